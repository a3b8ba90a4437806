"""Apply manual corrections from editors (`desk_overrides`) and other overrides of feed values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.functions.numbers import false_if_null
from tallydesk.operators.materialize import broadcast_if_small
from tallydesk.operators.ranking import last_per_key
from tallydesk.sources.tables import read_table


def read_overrides(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "desk_overrides").filter(F.col("kind") == kind)


def get_latest_overrides(overrides: DataFrame, target_column: str) -> DataFrame:
    """Return the most recently entered override for each state and `target_column` value."""
    return last_per_key(
        overrides, ["statepostal", target_column], "entered_at", "override_id"
    )


def apply_desk_calls(records: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply each race call override to the wire records fetched at or after the time it was entered.

    An `uncall` sets `winner` to false for its state and race; the original flag is preserved as `wire_winner`.
    `manual_winner` flags the candidate named by the race's latest `winner` override as of the fetch.
    """
    race_key = ["statepostal", "raceid"]
    uncalled_races = (
        overrides.filter("kind = 'uncall'")
        .groupBy(*race_key)
        .agg(F.min("entered_at").alias("uncalled_at"))
    )
    winner_overrides = last_per_key(
        overrides.filter("kind = 'winner'"), [*race_key, "entered_at"], "override_id"
    ).select(
        F.struct(*race_key).alias("named_race"),
        "target_name",
        "entered_at",
        F.lead("entered_at")
        .over(Window.partitionBy(*race_key).orderBy("entered_at"))
        .alias("replaced_at"),
    )
    is_active = F.expr(
        "entered_at <= fetched_at AND (replaced_at IS NULL OR fetched_at < replaced_at)"
    )
    winner_columns = {
        "wire_winner": F.col("winner"),
        "winner": F.when(F.col("uncalled_at") <= F.col("fetched_at"), False).otherwise(
            F.col("winner")
        ),
        "manual_winner": false_if_null(F.col("last_name") == F.col("target_name")),
    }
    return (
        records.join(broadcast_if_small(uncalled_races), race_key, "left")
        .join(
            broadcast_if_small(winner_overrides),
            (F.struct(*race_key) == F.col("named_race")) & is_active,
            "left",
        )
        .withColumns(winner_columns)
        .select(*dict.fromkeys([*records.columns, *winner_columns]))
    )


def with_constant_values(
    df: DataFrame, values: Mapping[str, float | bool | str]
) -> DataFrame:
    """Overwrite columns with constants, preserving their types. Columns missing from `df` are ignored."""
    column_types = {
        field.name: field.dataType for field in df.schema if field.name in values
    }
    return df.withColumns(
        {
            name: F.lit(values[name]).cast(data_type)
            for name, data_type in column_types.items()
        }
    )
