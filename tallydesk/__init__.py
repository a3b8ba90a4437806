"""Election-night data pipelines on Spark: ingest, validate, publish, print and analyse results."""

__version__ = "0.1.0"
