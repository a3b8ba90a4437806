"""Parse TopoJSON base maps, which contain layers of shapes that reference shared arcs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.json_text import is_json_object
from tallydesk.sources.downloads import utf8_text

LAYERS = ("counties", "states")

# Nested values are read as JSON strings and parsed separately, so a type mismatch in one doesn't affect the others.
SHAPE_SCHEMA = "type string, id string, arcs string, properties string"
METADATA_SCHEMA = "type string, bbox string, transform string, arcs string"


def is_json_document() -> Column:
    return is_json_object(utf8_text())


def shapes(documents: DataFrame) -> DataFrame:
    """Return one row per shape in each layer of each document, with `arcs` as a JSON string."""
    layers = [
        F.struct(
            F.lit(layer).alias("layer"),
            F.get_json_object(utf8_text(), f"$.objects.{layer}.geometries").alias(
                "geometries"
            ),
        )
        for layer in LAYERS
    ]
    return (
        documents.select("file_id", F.inline(F.array(*layers)))
        .select(
            "file_id",
            "layer",
            F.posexplode(F.from_json("geometries", "array<string>")).alias(
                "index", "shape"
            ),
        )
        .withColumn("shape", F.from_json("shape", SHAPE_SCHEMA))
        .withColumn(
            "properties", F.from_json("shape.properties", "map<string, string>")
        )
        .select(
            "file_id",
            "layer",
            (F.col("index").cast("bigint") + 1).alias("shape_no"),
            F.col("shape.id").alias("area_id"),
            F.coalesce(F.col("properties")["name"], F.col("properties")["NAME"]).alias(
                "area_name"
            ),
            F.col("shape.type").alias("geom_type"),
            "shape.arcs",
        )
    )


def extract_topology_metadata(documents: DataFrame) -> DataFrame:
    """Extract each document's type, bounding box, arcs and `transform` (as a JSON string)."""
    return documents.withColumn(
        "frame", F.from_json(utf8_text(), METADATA_SCHEMA)
    ).select(
        "file_id",
        "file_name",
        "frame.type",
        F.from_json("frame.bbox", "array<double>").alias("bbox"),
        "frame.transform",
        F.from_json("frame.arcs", "array<array<array<bigint>>>").alias("arcs"),
    )
