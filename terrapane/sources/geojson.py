"""Areas of interest from GeoJSON text, and areas written back as GeoJSON.

Input is one row per file, ``(path, content)``.  Parsing is Spark's JSON
reader applied per row (``from_json``): the top level and each feature's
geometry are read with their coordinates kept as raw JSON text, then the
coordinates are parsed with the array type their geometry type calls for.
Every file becomes either one row of polygons with its bounding box, or a
quarantine row with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

_GEOMETRY = StructType([StructField("type", StringType()), StructField("coordinates", StringType())])
_FILE = StructType([
    StructField("type", StringType()),
    StructField("geometry", _GEOMETRY),
    StructField("features", ArrayType(StructType([
        StructField("type", StringType()), StructField("geometry", _GEOMETRY)]))),
])
RING = ArrayType(ArrayType(DoubleType()))
POLYGON = ArrayType(RING)
MULTIPOLYGON = ArrayType(POLYGON)
AREA_TYPES = ("Polygon", "MultiPolygon")


def _polygons(geometry: Column) -> Column:
    """Polygons of one geometry: a Polygon as a list of one, a MultiPolygon as is."""
    return (F.when(geometry["type"] == "Polygon",
                   F.array(F.from_json(geometry["coordinates"], POLYGON)))
            .when(geometry["type"] == "MultiPolygon",
                  F.from_json(geometry["coordinates"], MULTIPOLYGON)))


def _bounds(polygons: Column) -> dict[str, Column]:
    positions = F.flatten(F.flatten(polygons))
    xs = F.transform(positions, lambda p: p[0])
    ys = F.transform(positions, lambda p: p[1])
    return {"minx": F.array_min(xs), "miny": F.array_min(ys),
            "maxx": F.array_max(xs), "maxy": F.array_max(ys)}


def parse_aois(files: DataFrame) -> DataFrame:
    """Every file with its polygons and box, or NULL polygons and a ``reason``.

    A Feature gives its geometry if it is a Polygon or MultiPolygon.  A
    FeatureCollection gives its Polygons in order, then the polygons of its
    MultiPolygons, flattened.  Unparseable text, another top-level type (a
    bare geometry included), any other geometry type, or no polygon at all
    is rejected.

    The parser stops after the first JSON value, so each text is read as the
    first element of a list that ends with a marker: text after the value
    spoils the list or the marker's place.
    """
    listed = F.from_json(F.concat(F.lit("["), F.col("content"), F.lit(',{"type":"end"}]')), ArrayType(_FILE))
    whole = (F.size(listed) == 2) & (F.get(listed, F.lit(1))["type"] == "end")
    parsed = files.select("path", F.when(whole, F.get(listed, F.lit(0))).alias("doc"))
    top = F.col("doc.type")
    feats = F.coalesce(F.col("doc.features"), F.array())
    geoms = F.transform(feats, lambda f: f["geometry"])
    bad_type = F.exists(geoms, lambda g: g.isNull() | ~g["type"].isin(*AREA_TYPES))
    coll_polys = F.concat(
        F.flatten(F.transform(F.filter(geoms, lambda g: g["type"] == "Polygon"), _polygons)),
        F.flatten(F.transform(F.filter(geoms, lambda g: g["type"] == "MultiPolygon"), _polygons)))
    feature_polys = _polygons(F.col("doc.geometry"))
    polygons = (F.when(top == "FeatureCollection", coll_polys)
                .when(top == "Feature", feature_polys))
    unreadable = F.exists(F.coalesce(polygons, F.array()), lambda p: p.isNull())
    reason = (F.when(F.col("doc").isNull() | top.isNull(), "unparseable JSON")
              .when(~top.isin("FeatureCollection", "Feature"), F.concat(F.lit("unsupported top-level type "), top))
              .when((top == "Feature") & (F.col("doc.geometry").isNull()
                                          | ~F.col("doc.geometry.type").isin(*AREA_TYPES)),
                    "unsupported geometry type")
              .when((top == "FeatureCollection") & bad_type, "unsupported geometry type")
              .when(unreadable, "unreadable coordinates")
              .when((F.coalesce(F.size(polygons), F.lit(0)) <= 0)
                    | F.exists(polygons, lambda p: F.size(F.flatten(p)) <= 0), "no polygon"))
    out = parsed.select("path", polygons.alias("polygons"), reason.alias("reason"))
    b = _bounds(F.col("polygons"))
    return out.select("path", F.when(F.col("reason").isNull(), F.col("polygons")).alias("polygons"),
                      *[F.when(F.col("reason").isNull(), c).alias(k) for k, c in b.items()],
                      "reason")


def load_aois(files: DataFrame) -> DataFrame:
    """Accepted areas: ``path, polygons, minx, miny, maxx, maxy``."""
    return (parse_aois(files).where(F.col("reason").isNull())
            .select("path", "polygons", "minx", "miny", "maxx", "maxy"))


def rejected_aois(files: DataFrame) -> DataFrame:
    """Quarantined files: ``path, reason``."""
    return parse_aois(files).where(F.col("reason").isNotNull()).select("path", "reason")


def box_geojson(minx="minx", miny="miny", maxx="maxx", maxy="maxy") -> Column:
    """A FeatureCollection text holding the box as one closed-ring Polygon."""
    x0, y0, x1, y1 = [F.col(c) for c in (minx, miny, maxx, maxy)]
    ring = F.array(F.array(x0, y0), F.array(x1, y0), F.array(x1, y1), F.array(x0, y1),
                   F.array(x0, y0))
    feature = F.struct(F.lit("Feature").alias("type"),
                       F.create_map().cast("map<string,string>").alias("properties"),
                       F.struct(F.lit("Polygon").alias("type"),
                                F.array(ring).alias("coordinates")).alias("geometry"))
    return F.to_json(F.struct(F.lit("FeatureCollection").alias("type"),
                              F.array(feature).alias("features")))
