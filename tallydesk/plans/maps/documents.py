"""Build complete map documents for the map client, each as a single JSON value."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.election import DEM_NOMINEE, GOP_NOMINEE, NOMINEES
from tallydesk.functions.formats import text
from tallydesk.operators.materialize import checkpoint_to_storage
from tallydesk.operators.verdicts import EVEN, NO_VOTES
from tallydesk.plans.poll_run import PollRun
from tallydesk.session import resolve_output_dir
from tallydesk.sinks.single_files import (
    JSON_ARRAY_FRAMING,
    read_fragments,
    write_single_files,
)
from tallydesk.sinks.tables import save_json
from tallydesk.sources import topology
from tallydesk.sources.downloads import get_latest_per_file, read_downloads
from tallydesk.sources.wire_feed import (
    nominee_vote_aggregates,
    is_presidential,
    read_current_entries,
)

GEOMETRY_COLLECTION = "GeometryCollection"


def pack_map_collections(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Aggregate each state's county shapes and both nominees' votes into one JSON geometry collection.

    Writes the same files as `serve_map_collections`. Each returned row holds an entire collection, so it must fit
    in a single task's memory.
    """
    run = PollRun.start(spark, data_dir, "pack_map_collections", out_dir, run_time)
    features = checkpoint_to_storage(_build_county_features(run))
    _write_geometry_collections(features, run)
    return features.groupBy("statepostal").agg(
        F.lit(GEOMETRY_COLLECTION).alias("collection_type"),
        F.count("*").alias("n_features"),
        F.sort_array(F.collect_list(F.struct("feature_no", "geometry")))[
            "geometry"
        ].alias("geometries"),
    )


def serve_map_collections(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write each state's county shapes and votes as one JSON collection of any size, and list its geometries.

    No task holds all of a state's shapes in memory when writing or reading the file. Returns one row per geometry
    read back from the files, numbered from 1 within each file, with its ring and arc counts.
    """
    run = PollRun.start(spark, data_dir, "serve_map_collections", out_dir, run_time)
    features = _build_county_features(run)
    fragments = read_fragments(
        _write_geometry_collections(features, run), run.folder, JSON_ARRAY_FRAMING
    )
    return fragments.withColumn(
        "geometry", F.from_json("text", features.schema["geometry"].dataType)
    ).selectExpr(
        "statepostal",
        "fragment_no AS geometry_no",
        *[
            f"geometry.{name}"
            for name in ("area_id", "area_name", "geom_type", "dem_votes", "gop_votes")
        ],
        "bigint(size(geometry.arcs)) AS n_rings",
        "bigint(size(flatten(array_compact(geometry.arcs)))) AS n_arcs",
    )


def _build_county_features(run: PollRun) -> DataFrame:
    votes = (
        run.entries.filter(is_presidential("county"))
        .groupBy(F.col("fipscode").alias("area_id"))
        .agg(
            F.sum(F.when(F.col("last_name") == DEM_NOMINEE, F.col("votes"))).alias(
                "dem_votes"
            ),
            F.sum(F.when(F.col("last_name") == GOP_NOMINEE, F.col("votes"))).alias(
                "gop_votes"
            ),
        )
    )
    geometry = F.struct(
        "area_id", "area_name", "geom_type", "arcs", "dem_votes", "gop_votes"
    ).alias("geometry")
    counties = run.table("map_features").filter(
        (F.col("layer") == "counties") & F.col("statepostal").isNotNull()
    )
    return counties.join(votes, "area_id", "left").select(
        "statepostal", "feature_no", geometry
    )


def _write_geometry_collections(features: DataFrame, run: PollRun) -> DataFrame:
    """Write one file per state, with one fragment per feature. Returns the file segments joined to their states."""
    document = run.document("counties", F.col("statepostal")).alias("document")
    frame_columns = {
        "names": F.array(text(F.col("document"), ".json")),
        "head": F.lit(f'{{"type":"{GEOMETRY_COLLECTION}","geometries":[\n'),
        "tail": F.lit("\n]}\n"),
    }
    states = features.select("statepostal").distinct().select("statepostal", document)
    geometry_json = F.to_json("geometry", {"ignoreNullFields": "false"}).alias("text")
    fragments = features.select(
        document,
        F.lit(0).alias("section"),
        F.col("feature_no").alias("position"),
        geometry_json,
    )
    return write_single_files(
        states.withColumns(frame_columns), fragments, run.folder, JSON_ARRAY_FRAMING
    ).join(states, "document")


def rebuild_map_documents(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Enrich the latest valid download of every base map with each county's presidential leader.

    Only counties with results are kept. The topology metadata and shared arcs are unchanged, so each line of the
    `documents` table is a TopoJSON document with an added `file_name` field.
    """
    output_dir = resolve_output_dir(spark, out_dir, "rebuild_map_documents")
    valid_downloads = read_downloads(spark, data_dir, "topology").filter(
        topology.is_json_document()
    )
    documents = checkpoint_to_storage(get_latest_per_file(valid_downloads))

    shape_struct = F.struct(
        "shape_no", "area_id", "area_name", "leader", "geom_type", "arcs"
    )
    shapes_with_leaders = (
        topology.shapes(documents)
        .filter(F.col("layer") == "counties")
        .join(_compute_county_leaders(read_current_entries(spark, data_dir)), "area_id")
        .groupBy("file_id")
        .agg(F.sort_array(F.collect_list(shape_struct)).alias("shapes"))
    )
    enriched = topology.extract_topology_metadata(documents).join(
        shapes_with_leaders, "file_id", "left"
    )
    enriched = checkpoint_to_storage(
        enriched.withColumn("shapes", F.coalesce("shapes", F.array()))
    )
    save_json(_to_topologies(enriched), f"{output_dir}/documents")
    geometries = F.transform(
        "shapes", lambda shape: shape.dropFields("shape_no", "geom_type", "arcs")
    )
    return enriched.select(
        "file_name",
        "file_id",
        "bbox",
        F.col("arcs").alias("shared_arcs"),
        geometries.alias("geometries"),
    )


def _compute_county_leaders(entries: DataFrame) -> DataFrame:
    dem, gop = F.col("dem_votes"), F.col("gop_votes")
    leader = (
        F.when((dem == 0) & (gop == 0), NO_VOTES)
        .when(dem == gop, EVEN)
        .when(dem > gop, DEM_NOMINEE)
    )
    return (
        entries.filter(is_presidential("county") & F.col("last_name").isin(*NOMINEES))
        .groupBy(F.col("fipscode").alias("area_id"))
        .agg(*nominee_vote_aggregates())
        .select("area_id", leader.otherwise(GOP_NOMINEE).alias("leader"))
    )


def _to_topologies(documents: DataFrame) -> DataFrame:
    geometries = F.transform(
        "shapes",
        lambda shape: F.struct(
            shape.geom_type.alias("type"),
            shape.area_id.alias("id"),
            F.try_parse_json(shape.arcs).alias("arcs"),
            F.struct(shape.area_name.alias("name"), shape.leader.alias("leader")).alias(
                "properties"
            ),
        ),
    )
    counties = F.struct(
        F.lit(GEOMETRY_COLLECTION).alias("type"), geometries.alias("geometries")
    )
    objects = F.struct(counties.alias("counties")).alias("objects")
    transform = F.try_parse_json("transform").alias("transform")
    return documents.select("file_name", "type", "bbox", transform, objects, "arcs")
