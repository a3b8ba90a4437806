"""Edit-distance document fingerprints, and near-duplicate detection using LSH banding and exact verification.

Null text is treated as an empty string, and texts are never truncated. Identical texts have identical fingerprints.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.edit_embedding import EditEmbedding, Fingerprint
from tallydesk.llm.edit_links import BLOCK_BYTES, find_verified_edges
from tallydesk.llm.frames import stored
from tallydesk.llm.text import whole_text
from tallydesk.operators.components import with_component_totals
from tallydesk.operators.materialize import checkpoint_to_storage
from tallydesk.operators.ranking import first_per_key

# Amount of text a task fingerprints in one vectorized batch.
_BYTES_PER_BATCH = 4 << 20

_COMPARISON_TYPE = pa.struct(
    [
        ("fingerprint", pa.string()),
        ("likeness", pa.float64()),
        ("shares_band", pa.bool_()),
        ("distance", pa.int64()),
    ]
)


def fingerprint(text: Column | str, embedding: EditEmbedding | None = None) -> Column:
    """Return the text's fingerprint as a string."""
    return compare_fingerprints(text, embedding=embedding)[0]["fingerprint"]


def likeness(
    left: Column | str, right: Column | str, embedding: EditEmbedding | None = None
) -> Column:
    """Return the similarity of two serialized fingerprints, from 0 to 1, or null if either is null."""
    embedding = embedding or EditEmbedding()

    def compute_similarity(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        pairs = zip(left_values.to_pylist(), right_values.to_pylist())
        scores = [
            None if None in pair else embedding.likeness(*map(embedding.parse, pair))
            for pair in pairs
        ]
        return pa.array(scores, pa.float64())

    return F.arrow_udf(compute_similarity, "double")(left, right)


def compare_fingerprints(
    text: Column | str, *others: Column | str, embedding: EditEmbedding | None = None
) -> Column:
    """Fingerprint one or more text columns and compare each with the first, row by row.

    Returns an array with one struct per text: its `fingerprint`, its similarity to the first text (`likeness`),
    whether they share a band (`shares_band`), and their edit `distance` if they do and are verified near-duplicates.
    """
    embedding = embedding or EditEmbedding()

    def compare_row(
        texts: tuple[pa.Scalar, ...], fingerprints: tuple[Fingerprint, ...]
    ) -> Iterator[tuple]:
        yield str(fingerprints[0]), 1.0, True, 0
        bands = set(embedding.bands(fingerprints[0]))
        for other_text, other_fingerprint in zip(texts[1:], fingerprints[1:]):
            shares_band = not bands.isdisjoint(embedding.bands(other_fingerprint))
            distance = (
                embedding.verified_distance(texts[0].as_py(), other_text.as_py())
                if shares_band
                else None
            )
            yield str(other_fingerprint), embedding.likeness(
                fingerprints[0], other_fingerprint
            ), shares_band, distance

    def compare_batch(*columns: pa.Array) -> pa.Array:
        rows = map(
            compare_row, zip(*columns), zip(*_fingerprint_columns(embedding, *columns))
        )
        return pa.array(map(list, rows), pa.list_(_COMPARISON_TYPE))

    schema = "array<struct<fingerprint: string, likeness: double, shares_band: boolean, distance: bigint>>"
    return F.arrow_udf(compare_batch, schema)(*map(whole_text, [text, *others]))


def cluster_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    embedding: EditEmbedding | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's id and `class_id`: the smallest id in its cluster of exact and verified near-duplicates.

    Duplicate rows are preserved. Rows with a null id are clustered normally, and `class_id` is null only if every id
    in the cluster is null. Other columns are ignored, and empty input gives an empty result. A task verifies about
    twice `block_bytes` of text at a time, or two texts if they are longer; this setting doesn't affect the result.
    """
    embedding = embedding or EditEmbedding()

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(embedding.bands, _fingerprint_columns(embedding, texts)[0]),
            pa.list_(pa.int64()),
        )

    rows = docs.select(
        F.col(id_column).alias("id"), whole_text(text_column).alias("text")
    )
    rows = rows.withColumn("digest", F.sha2("text", 256))
    distinct_texts = stored(
        first_per_key(rows, ["digest"], [F.asc_nulls_last("id")])
        .withColumn("bands", F.arrow_udf(compute_band_keys, "array<bigint>")("text"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = find_verified_edges(distinct_texts, embedding, block_bytes)
    clusters = with_component_totals(
        distinct_texts.select("node", "id", "digest"),
        "node",
        edges,
        class_id=F.min("id"),
    )
    labels = checkpoint_to_storage(clusters.select("digest", "class_id"))
    return rows.join(labels, "digest").select(F.col("id").alias(id_column), "class_id")


def _fingerprint_columns(
    embedding: EditEmbedding, *columns: pa.Array
) -> list[list[Fingerprint]]:
    """Return each column's fingerprints. Texts are deduplicated first, then batched by similar length."""
    digests = [
        [xxhash.xxh3_128_digest(text.as_buffer()) for text in column]
        for column in columns
    ]
    texts = {
        digest: text
        for column_digests, column in zip(digests, columns)
        for digest, text in zip(column_digests, column)
    }
    pending = sorted(texts, key=lambda digest: texts[digest].as_buffer().size)
    fingerprints = {}
    while pending:
        batch, n_bytes = [], 0
        while pending and n_bytes < _BYTES_PER_BATCH:
            batch.append(pending.pop())
            n_bytes += texts[batch[-1]].as_buffer().size
        fingerprints.update(
            zip(
                batch,
                embedding.fingerprints([texts[digest].as_py() for digest in batch]),
            )
        )
    return [
        [fingerprints[digest] for digest in column_digests]
        for column_digests in digests
    ]
