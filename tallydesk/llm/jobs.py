"""Jobs that run the corpus operators on the tables in a data directory, using production settings.

`documents` has `doc_id`, `text` and `source`, `pages` has `page_id`, `url` and `html`, and `embeddings` has `vec_id`
and `embedding`.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm.alignment import Alignment
from tallydesk.llm.fingerprints import cluster_near_duplicates
from tallydesk.llm.frames import read_table, stored
from tallydesk.llm.html_text import with_main_text
from tallydesk.llm.line_dedup import drop_common_lines
from tallydesk.llm.mixing import SourceMix, assign_cyclic_weights
from tallydesk.llm.packing import pack_pieces
from tallydesk.llm.quality import calibrate_rules, with_quality
from tallydesk.llm.sharding import write_shards
from tallydesk.llm.simhash import simhash_components
from tallydesk.llm.token_files import read_token_files, write_token_files
from tallydesk.llm.token_ids import TokenIdEncoder
from tallydesk.llm.tokens import tokenize_into_pieces
from tallydesk.llm.warc_reader import payload_digest, read_warc, resolve_revisits
from tallydesk.llm.warc_writer import write_warc
from tallydesk.llm.whitening import fit_whitening, is_valid_vector
from tallydesk.session import new_scratch_dir

__all__ = [
    "align_tokenizers",
    "archive_pages",
    "deduplicate_lines",
    "edit_near_copies",
    "export_token_ids",
    "extract_main_text",
    "judge_quality",
    "mix_sources",
    "pack_documents",
    "shard_documents",
    "simhash_near_duplicates",
    "whiten_embeddings",
]

# Equivalent DuckDB queries, which expect views with the same names as the tables.
DEDUPLICATE_LINES_SQL = (
    Path(__file__).with_name("deduplicate_lines.sql").read_text(encoding="utf-8")
)
ARCHIVE_PAGES_SQL = (
    Path(__file__).with_name("archive_pages.sql").read_text(encoding="utf-8")
)


def edit_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate cluster and its near-duplicate cluster by edit distance."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents, and return line counts and cleaned-text hashes."""
    cleaned = drop_common_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    components = simhash_components(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article of every page as plain text."""
    pages = with_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word, repetition and compression metrics, filter result and rejection reason."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_quality(docs, rules=calibrate_rules(docs))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "reason",
        "ratio",
        "n_chunks",
        "n_odd_chunks",
    )


def build_training_mix(docs: DataFrame) -> SourceMix:
    """Build a mix of 1.5x the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return SourceMix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), share=1.5, max_epochs=2
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    return build_training_mix(read_table(spark, data_dir, "documents")).takings()


def archive_pages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files with deduplicated payloads, then read them back and return record metadata.

    Without `out_dir`, the files are intermediate output in the shared scratch directory.
    """
    path = f"{out_dir or new_scratch_dir(spark)}/archive_pages"
    write_warc(read_table(spark, data_dir, "pages"), path)
    metadata = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": payload_digest("payload"),
    }
    captures = resolve_revisits(read_warc(spark, path), **metadata)
    return captures.select(
        "page_id",
        *metadata,
        "record_type",
        F.col("original_page_id").alias("refers_to"),
    )


def tokenize_with_checksums(
    docs: DataFrame, max_length: int = 1024, tokenizer_path: str | None = None
) -> DataFrame:
    """Run `tokenize_into_pieces` and add a CRC-32 checksum of each piece's token ids."""
    pieces = tokenize_into_pieces(
        docs, max_length=max_length, tokenizer_path=tokenizer_path
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    sequence_length: int = 1024,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize the documents, bin-pack them into sequences using best-two-fit, and return each piece's placement."""
    pieces = tokenize_with_checksums(
        read_table(spark, data_dir, "documents"), sequence_length, tokenizer_path
    )
    return pack_pieces(pieces.drop("ids"), sequence_length)


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    max_bytes: int = 16 << 20,
) -> DataFrame:
    """Write the documents as shards of at most `max_bytes` of text, then read back their shard assignments.

    Without `out_dir`, the files are intermediate output in the shared scratch directory.
    """
    path = f"{out_dir or new_scratch_dir(spark)}/shard_documents"
    written = write_shards(read_table(spark, data_dir, "documents"), path, max_bytes)
    return written.select(
        "doc_id",
        "shard",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
    )


def whiten_embeddings(
    spark: SparkSession, data_dir: str, *, n_components: int = 4, steps: int = 256
) -> DataFrame:
    """Floor-quantize valid embeddings to `steps` levels per unit, whiten them, and return their leading components.

    The fit uses only the `n` distinct vectors, since duplicates would skew it. `deviation` is a vector's squared
    distance from their mean, multiplied by `n` squared. It is an integer, or null on 64-bit overflow.
    """
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_valid_vector(F.col("embedding"))
    )
    quantized = embeddings.selectExpr(
        "vec_id", f"transform(embedding, entry -> floor({steps} * double(entry))) AS x"
    )
    distinct = stored(quantized.select("x").distinct())
    whitening = fit_whitening(distinct, "x", n_components=n_components)

    dimension_sums = (
        distinct.select(F.posexplode("x"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
        .collect()
    )
    sums_sql = ", ".join(
        "NULL" if total is None else f"{total}L" for _, total in sorted(dimension_sums)
    )
    n_sql = f"{whitening.n_vectors}L"
    diff_sql = f"try_subtract(try_multiply({n_sql}, zeroifnull(entry)), total)"
    diffs_sql = f"zip_with(x, CAST(array({sums_sql}) AS array<bigint>), (entry, total) -> {diff_sql})"
    deviation_sql = f"aggregate({diffs_sql}, 0L, (so_far, gap) -> try_add(so_far, try_multiply(gap, gap)))"
    whitened = whitening.apply(quantized, "x").selectExpr(
        "vec_id", "whitened", f"{deviation_sql} AS deviation"
    )
    return whitened.select("*", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.expr(n_sql).alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(whitening.explained)
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(whitening.identity_error(distinct, "x")).alias("identity_error"),
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    sequence_length: int = 2048,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the token ids as Arrow files of fixed-length sequences, then read back a summary of each document.

    Without `out_dir`, the files are intermediate output in the shared scratch directory.
    """
    path = f"{out_dir or new_scratch_dir(spark)}/export_token_ids"
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        path,
        token_ids=TokenIdEncoder(tokenizer_path),
        sequence_length=sequence_length,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def align_tokenizers(
    spark: SparkSession,
    data_dir: str,
    *,
    byte_tokenizer_path: str | None = None,
    piece_model_path: str | None = None,
) -> DataFrame:
    """Align each document's tokens across two tokenizers, and score the alignment links by corpus frequency."""
    alignment = Alignment(
        read_table(spark, data_dir, "documents"),
        byte_tokenizer_path=byte_tokenizer_path,
        piece_model_path=piece_model_path,
        groups_as=lambda groups: F.when(groups == "", "").otherwise(
            F.sha2(groups, 256)
        ),
    )
    return alignment.documents().withColumnRenamed("groups", "groups_sha256")
