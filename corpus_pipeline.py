"""From raw documents to piece ids for training, in five stages.

Each stage works on all that the one before it kept: quality rules, toxicity,
near duplicates, the mix of sources, and encoding. ``run`` writes each stage's
result below the session's checkpoint folder and reads it again, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.jobs import read, tokenizer_file, toxic_training_labels
from strata.llm.mixing import mix
from strata.llm.near_duplicates import keep_one_of_each
from strata.llm.pieces import encode_pieces, load_pieces
from strata.llm.quality_rules import keep_quality
from strata.llm.toxic_spans import drop_toxic, fit_toxic_spans
from strata.session import new_workspace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_quality(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below 0.3 by a tagger trained on the labelled ones among them."""
    return drop_toxic(docs, fit_toxic_spans(docs, toxic_training_labels(spark, sf_dir)))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, compared by five-word shingles."""
    return keep_one_of_each(docs, words=5)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and text forms reach their target shares."""
    return mix(docs).filter("kept").select("row.*")


def piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of the chosen documents."""
    return encode_pieces(docs, load_pieces(tokenizer_file("piece_bpe_32k.model")))


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = new_workspace(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
