"""Entity pipelines (bronze, silver, gold) and reports, built from the operators."""
