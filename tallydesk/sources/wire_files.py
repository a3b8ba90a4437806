"""Parse raw wire service responses, each a JSON array of flat records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydesk.functions.json_text import is_json_array, cast_json_value
from tallydesk.sources.downloads import utf8_text
from tallydesk.sources.tables import SCHEMAS, build_string_schema

# Maps `wire_results` columns to their JSON keys, where the names differ.
JSON_KEYS_BY_COLUMN = {
    "unit_level": "level",
    "first_name": "first",
    "last_name": "last",
}


def with_parsed_records(downloads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `records`, with the given columns parsed as strings; null unless the payload is an array of objects."""
    schema = f"array<struct<{build_string_schema(JSON_KEYS_BY_COLUMN.get(name, name) for name in columns)}>>"
    parsed = downloads.withColumn(
        "records", F.when(is_json_array(utf8_text()), F.from_json(utf8_text(), schema))
    )
    return parsed.withColumn(
        "records",
        F.when(
            F.forall("records", lambda record: record.isNotNull()), F.col("records")
        ),
    )


def explode_typed_records(
    downloads: DataFrame, columns: Sequence[str], *passthrough_columns: Column | str
) -> DataFrame:
    """Explode `records` into typed rows, numbered from 1. Missing or wrongly typed values become null."""
    schema = StructType.fromDDL(SCHEMAS["wire_results"])
    typed_columns = [
        cast_json_value(
            F.col("record")[JSON_KEYS_BY_COLUMN.get(name, name)],
            schema[name].dataType.simpleString(),
        ).alias(name)
        for name in columns
    ]
    exploded = downloads.select("*", F.posexplode("records").alias("index", "record"))
    return exploded.select(
        *passthrough_columns,
        (F.col("index").cast("bigint") + 1).alias("record_no"),
        *typed_columns,
    )
