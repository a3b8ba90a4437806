import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallydesk.llm import jobs
from tallydesk.llm.sharding import with_shard
from tests.llm.samples import (
    to_multiset,
    preserves_colliding_columns,
    get_executed_plan,
    read_sample_rows,
    table,
    with_colliding_columns,
)


def size(text):
    return len((text or "").encode())


def reference_extendible_hashing(rows, max_bytes, prefix=""):
    """Assign (doc_id, text, hash bits) rows to shards by extendible hashing, splitting one bit at a time."""
    if len(rows) <= 1 or sum(size(text) for _, text, _ in rows) <= max_bytes:
        return [(doc_id, f"b{prefix}") for doc_id, _, _ in rows]
    buckets = {
        prefix + bit: [row for row in rows if row[2].startswith(prefix + bit)]
        for bit in "01"
    }
    return [
        assignment
        for child_prefix, bucket in buckets.items()
        for assignment in reference_extendible_hashing(bucket, max_bytes, child_prefix)
    ]


def test_shards_match_reference_extendible_hashing(strained):
    rng = random.Random(5)
    rows = [(i, "é" * rng.randint(0, 6)) for i in range(3000)]
    rows += [
        (-1, "x" * 5000),
        (-2, "x" * 4000),
        (-3, "x" * 3999),
        (None, "no id"),
        (-4, None),
    ]
    docs_df = table(strained, rows)
    hashed_rows = docs_df.select(
        "*", F.lpad(F.bin(F.xxhash64(F.lit(0), "doc_id", "text")), 64, "0")
    ).collect()

    sharded_df = with_shard(
        with_colliding_columns(docs_df).withColumn("Shard", F.lit(0)), 4000
    )
    actual = sharded_df.collect()
    assert to_multiset((row.doc_id, row.shard) for row in actual) == to_multiset(
        reference_extendible_hashing(hashed_rows, 4000)
    )
    assert preserves_colliding_columns(actual) and "Python" not in get_executed_plan(
        sharded_df
    )


def test_duplicate_rows_exceeding_size_limit_overflow_into_numbered_shards(strained):
    rows = [(1, "0123456789")] * 95 + [(2, "x" * 500)] * 2 + [(3, "fits")] * 3
    actual = with_shard(table(strained, rows), 100).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(rows)
    assert sorted(Counter(row.shard for row in actual).values()) == [
        1,
        1,
        3,
        5,
        *[10] * 9,
    ]


def test_job_writes_all_documents_with_one_file_per_shard(spark, sample_dir, out):
    manifest_rows = jobs.shard_documents(
        spark, str(sample_dir), out_dir=str(out), max_bytes=160_000
    ).collect()
    written_rows = []
    for shard_dir in (out / "shard_documents").glob("shard=*"):
        (file,) = shard_dir.glob("*.parquet")
        rows = pq.ParquetFile(file).read().to_pylist()
        assert sum(size(row["text"]) for row in rows) <= 160_000
        written_rows += [
            (row["doc_id"], row["text"], shard_dir.name.removeprefix("shard="))
            for row in rows
        ]
    assert to_multiset(row[:2] for row in written_rows) == to_multiset(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(manifest_rows) == to_multiset(
        (doc_id, shard, size(text)) for doc_id, text, shard in written_rows
    )
    assert len({len(row.shard) for row in manifest_rows}) > 1
