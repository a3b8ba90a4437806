"""The county lookup table (`county_lookup`)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallydesk.operators.materialize import prepare_for_skew_join
from tallydesk.operators.ranking import first_per_key
from tallydesk.sources.state_feed import COUNTY
from tallydesk.sources.tables import read_table


def deduplicate_by_code(
    counties: DataFrame, key_columns: Sequence[str] = COUNTY
) -> DataFrame:
    """Return one county per state-assigned county code.

    The lookup is keyed by FIPS code. If rows share a state-assigned code, keep the lowest FIPS to avoid join fan-out.
    """
    return prepare_for_skew_join(first_per_key(counties, key_columns, ["fipscode"]))


def read_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_by_code(read_table(spark, data_dir, "county_lookup"))
