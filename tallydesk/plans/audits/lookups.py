"""Audits of lookup table coverage and of the county links that the lookups imply."""

import functools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.numbers import zero_if_null
from tallydesk.functions.seats import lookup_school_key
from tallydesk.operators.components import build_star_edges, with_component_totals
from tallydesk.sources.state_feed import COUNTY, read_current_entries
from tallydesk.sources.tables import read_table


class _LookupCheck(NamedTuple):
    lookup: str
    feeds: Sequence[str]  # feeds whose entries join to the lookup
    key: Sequence[str]  # join key columns in the feeds
    lookup_key: Sequence[str]  # corresponding join key columns in the lookup


_LOOKUP_CHECKS = (
    _LookupCheck("city", ["local"], ["district"], ["fips_code"]),
    _LookupCheck("school", ["school"], ["district"], ["school_dist_num"]),
    _LookupCheck(
        "county", ["county", "precinct"], ["county_id_sos"], ["county_id_sos"]
    ),
    _LookupCheck(
        "precinct",
        ["precinct"],
        ["county_id_sos", "precinct_id"],
        ["county_id_sos", "precinct_id"],
    ),
)


def lookup_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys in the current results that match zero or multiple lookup rows.

    Unmatched keys would be published with a blank name, and multiple matches would duplicate rows. `n_entries`
    is the number of entries affected by each key.
    """
    join_key = ["statepostal", "lookup_name", "codes"]

    def build_key(lookup_name: str, key_cols: Sequence[str]) -> list[Column]:
        return [
            F.lit(lookup_name).alias("lookup_name"),
            F.array(*key_cols).alias("codes"),
        ]

    key_structs = [
        F.when(
            F.col("feed").isin(*check.feeds),
            F.struct(*build_key(check.lookup, check.key)),
        )
        for check in _LOOKUP_CHECKS
    ]
    referenced_keys = (
        read_current_entries(
            spark,
            data_dir,
            sorted({feed for check in _LOOKUP_CHECKS for feed in check.feeds}),
        )
        .select("statepostal", F.inline(F.array_compact(F.array(*key_structs))))
        .groupBy(*join_key)
        .agg(F.count("*").alias("n_entries"))
    )
    lookup_key_dfs = [
        read_table(spark, data_dir, f"{check.lookup}_lookup")
        .dropna(subset=check.lookup_key)
        .select("statepostal", *build_key(check.lookup, check.lookup_key))
        for check in _LOOKUP_CHECKS
    ]
    match_counts = (
        functools.reduce(DataFrame.unionByName, lookup_key_dfs)
        .groupBy(*join_key)
        .count()
    )
    return (
        referenced_keys.join(match_counts, join_key, "left")
        .select(
            "statepostal",
            "lookup_name",
            F.get("codes", 0).alias("code"),
            F.get("codes", 1).alias("precinct_id"),
            zero_if_null("count").alias("n_matches"),
            "n_entries",
        )
        .filter("n_matches <> 1")
    )


def linked_county_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of counties linked by shared cities or school districts.

    A local race may depend on results from any county in its component. Each component is identified by its
    smallest FIPS code.
    """
    counties = read_table(spark, data_dir, "county_lookup")
    cities = read_table(spark, data_dir, "city_lookup").select(
        *COUNTY, F.lit("city").alias("kind"), F.col("fips_code").alias("place")
    )
    district_key = lookup_school_key(F.col("location_name"), F.col("school_dist_num"))
    schools = read_table(spark, data_dir, "school_lookup").select(
        *COUNTY, F.lit("school").alias("kind"), district_key.alias("place")
    )
    memberships = cities.unionByName(schools).dropna().distinct().join(counties, COUNTY)
    edges = build_star_edges(memberships, "fipscode", ["statepostal", "kind", "place"])
    component_aggs = {
        "group_id": F.min("fipscode"),
        "n_counties": F.count("*"),
        "touches_metro": F.bool_or("metro"),
    }
    nodes = counties.select("fipscode", "statepostal", "metro")
    return with_component_totals(nodes, "fipscode", edges, **component_aggs).drop(
        "metro"
    )
