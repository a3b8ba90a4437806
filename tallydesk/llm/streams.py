"""Helpers for streaming partitions through Python workers with bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 1024
_BYTES_PER_BATCH = 4 << 20

# Spark's default batch sizes suit small rows. With full documents, the Parquet reader, the Arrow writer and the
# Python worker would each buffer tens of megabytes per task.
LONG_TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_BYTES_PER_BATCH),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def use_small_batches(spark: SparkSession) -> None:
    """Apply any `LONG_TEXT_SETTINGS` not already set on the session. These do not affect query results."""
    for name, value in LONG_TEXT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of about `target_bytes`, without copying.

    Useful for operations that benefit from larger inputs.
    """
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply `transform` to each partition as an iterator of tuples, serializing rows as Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _batch_rows(transform(_iter_tuples(batches))):
            yield pa.record_batch(
                [
                    pa.array(values, field.type)
                    for values, field in zip(zip(*rows), arrow_schema)
                ],
                arrow_schema,
            )

    return df.mapInArrow(transform_partition, schema)


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *[
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_BATCH).columns
                ]
            )


def _batch_rows(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            len(value) for value in row if isinstance(value, (str, bytes, list))
        )
        if len(buffer) == _ROWS_PER_BATCH or buffered_bytes >= _BYTES_PER_BATCH:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer
