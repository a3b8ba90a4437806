"""Pipeline from raw documents to packed training sequences: filter, deduplicate lines and documents, mix, pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve the input columns and keep `n_chars` in sync with the text. The first stage drops null and empty texts.
A null source is treated as a separate source, a null id as a regular id, and duplicate rows are reduced to one
by the near-duplicate stage. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm.frames import read_table, stored
from tallydesk.llm.jobs import tokenize_with_checksums, build_training_mix
from tallydesk.llm.line_dedup import drop_common_lines
from tallydesk.llm.packing import pack_pieces
from tallydesk.llm.quality import calibrate_rules, drop_low_quality
from tallydesk.llm.simhash import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, incompressible or too repetitive, using rules calibrated on the corpus."""
    return drop_low_quality(docs, rules=calibrate_rules(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but one. Documents left empty are kept."""
    return _refresh_n_chars(drop_common_lines(docs, counts=False))


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target. A document sampled twice yields two rows with its original id."""
    return _refresh_n_chars(build_training_mix(docs).documents(epoch_column=None))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each input row, with its token `ids` and position in a 1024-token sequence."""
    packed = pack_pieces(tokenize_with_checksums(docs))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result as Parquet to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )
