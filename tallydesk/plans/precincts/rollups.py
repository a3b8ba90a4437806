"""Roll up precinct-level presidential results to larger areas."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydesk.operators.ranking import last_per_key
from tallydesk.plans.precincts import counts
from tallydesk.sources.counties import read_counties
from tallydesk.sources.state_feed import COUNTY, PRECINCT_KEY
from tallydesk.sources.tables import read_table

DISTRICT_COLUMNS = ("cong_dist", "leg_dist", "jud_dist", "mcd_fips", "school_dist_num")

PERCENTILES = (10, 25, 50, 75, 90)

# A quantile's rank error is at most the number of precincts divided by this value.
QUANTILE_ACCURACY = 10_000


def precinct_county_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party's presidential vote total and share at county, state and national level."""
    tier = F.when(F.grouping("statepostal") == 1, "nation").when(
        F.grouping("county_id_sos") == 1, "state"
    )
    area_votes = F.sum("votes").over(Window.partitionBy("tier", *COUNTY))
    return (
        counts.read_presidential_entries(spark, data_dir)
        .groupBy(*PRECINCT_KEY, "party")
        .agg(F.sum("votes").alias("votes"))
        .groupingSets(
            [["party", *COUNTY], ["party", "statepostal"], ["party"]], "party", *COUNTY
        )
        .agg(
            tier.otherwise("county").alias("tier"),
            F.sum("votes").alias("votes"),
            F.count("*").alias("n_precincts"),
        )
        .withColumn("vote_share", F.try_divide("votes", area_votes))
        .join(read_counties(spark, data_dir), COUNTY, "left")
        .select(
            "tier",
            *COUNTY,
            "party",
            "county_name",
            "votes",
            "vote_share",
            "n_precincts",
        )
    )


def precinct_district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate presidential votes by congressional, legislative, judicial, city and school district.

    Precincts missing from the lookup are grouped under a null code, so each district type sums to the state total.
    """
    vote_cols = ["dem_votes", "gop_votes", "total_votes"]
    district_lookup = last_per_key(
        read_table(spark, data_dir, "precinct_lookup"), PRECINCT_KEY, "line_no"
    )
    return (
        counts.read_presidential_votes(spark, data_dir)
        .join(district_lookup, PRECINCT_KEY, "left")
        .unpivot(
            ["statepostal", *vote_cols],
            list(DISTRICT_COLUMNS),
            "district_kind",
            "district_code",
        )
        .groupBy("statepostal", "district_kind", "district_code")
        .agg(*[F.sum(name).alias(name) for name in vote_cols])
        .withColumn(
            "dem_margin",
            F.try_divide(F.col("dem_votes") - F.col("gop_votes"), F.col("total_votes")),
        )
    )


def approx_precinct_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of precinct size and Democratic share, by state and nationally, for map legends."""
    metrics = F.create_map(
        F.lit("total_votes"),
        F.col("total_votes").cast("double"),
        F.lit("dem_share"),
        F.col("dem_votes") / F.col("total_votes"),
    )
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    estimates_by_percentile = F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    return (
        counts.read_reported_precincts(spark, data_dir)
        .select("statepostal", F.explode(metrics).alias("metric", "value"))
        .groupingSets([["metric", "statepostal"], ["metric"]], "metric", "statepostal")
        .agg(F.count("*").alias("n_precincts"), estimates.alias("estimates"))
        .select("*", F.explode(estimates_by_percentile).alias("pct_point", "estimate"))
        .select("statepostal", "metric", "pct_point", "n_precincts", "estimate")
    )
