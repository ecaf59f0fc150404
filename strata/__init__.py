"""strata: layered (bronze, silver, gold) insurance data pipelines on Apache Spark.

The package is organised by concern:

* ``sources``   - readers for landing drops, feeds and layer tables
* ``sinks``     - versioned layer tables, dated archives and catalog registration
* ``functions`` - column expressions (cleansing, parsing, formatting)
* ``operators`` - reusable DataFrame operators: quality rules, latest-per-key,
  merge (upsert), type-2 history, sketches, connected components
* ``plans``     - the entity pipelines and reports built from the operators
* ``streaming`` - Structured Streaming versions of the incremental loads
* ``jobs``      - runnable jobs of the form ``job(spark, data_dir)``
"""

__version__ = "0.1.0"
