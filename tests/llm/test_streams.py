import pyarrow as pa

from tallydesk.llm.streams import (
    LONG_TEXT_SETTINGS,
    coalesce_batches,
    use_small_batches,
)
from tallydesk.llm.tokens import tokenize_into_pieces

ARROW_MAX_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})

    session = spark.newSession()
    use_small_batches(session)
    texts_df = session.range(200, numPartitions=1).selectExpr(
        "lpad(id, 100000, 'x') AS text"
    )
    batch_sizes = texts_df.mapInArrow(
        measure_batches, "n_rows bigint, n_bytes bigint"
    ).collect()
    assert sum(row.n_rows for row in batch_sizes) == 200
    assert (
        max(row.n_bytes for row in batch_sizes)
        < int(LONG_TEXT_SETTINGS[ARROW_MAX_BYTES_SETTING]) + 200_000
    )


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_MAX_BYTES_SETTING, "123456789")
    use_small_batches(session)
    assert session.conf.get(ARROW_MAX_BYTES_SETTING).startswith("123456789")


def test_coalesce_batches_preserves_rows_in_order_and_yields_no_empty_tables():
    batches = [
        pa.record_batch({"n": pa.array(values, pa.int64())})
        for values in ([1], [], [2], [3, 4, 5], [6], [])
    ]
    assert [table["n"].to_pylist() for table in coalesce_batches(batches, 16)] == [
        [1, 2],
        [3, 4, 5],
        [6],
    ]
    assert not list(coalesce_batches(batches[1:2], 16))


def test_tokenization_is_independent_of_batch_size(spark):
    def collect_pieces(max_batch_bytes):
        session = spark.newSession()
        session.conf.set(ARROW_MAX_BYTES_SETTING, str(max_batch_bytes))
        docs_df = session.range(600, numPartitions=1).selectExpr(
            "id AS doc_id", "repeat(id || ' words. ', id) AS text"
        )
        return sorted(tokenize_into_pieces(docs_df).collect())

    assert collect_pieces(5_000) == collect_pieces(50_000_000)
