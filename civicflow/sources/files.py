"""File sources and sinks: header CSV, typed CSV in a Windows code page, JSON
records landed from an API, GeoJSON boundary files, and CSV / partitioned
Parquet outputs.

Every reader is a plain ``spark.read`` with an explicit or inferred schema,
so filters and projections applied afterwards are pushed into the scan where
the format allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Header CSV; types inferred unless a DDL ``schema`` is given.  The key
    stays an ordinary column (there is no row index)."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)


def _cp1252_repairs() -> tuple[str, str]:
    """Characters that Latin-1 decoding gives for bytes 0x80-0x9F, and what
    Windows-1252 means by them (derived from Python's codec)."""
    wrong, right = [], []
    for b in range(0x80, 0xA0):
        try:
            meant = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        wrong.append(bytes([b]).decode("latin-1"))
        right.append(meant)
    return "".join(wrong), "".join(right)


def read_csv_typed(spark: SparkSession, path: str, columns: dict[str, str], encoding: str = "utf-8") -> DataFrame:
    """Read only ``columns`` (name -> Spark type) of a header CSV.

    Values are read as text first so keys with leading zeros survive, then cast
    with ``try_cast`` (bad values become NULL).  ``cp1252`` files are decoded as
    Latin-1, which differs only in bytes 0x80-0x9F, and those characters are
    mapped back.
    """
    charset = "iso-8859-1" if encoding.lower() in ("cp1252", "windows-1252") else encoding
    raw = spark.read.option("header", "true").option("encoding", charset).csv(path)
    wrong, right = _cp1252_repairs() if charset != encoding else ("", "")
    out = []
    for name, dtype in columns.items():
        c = F.col(f"`{name}`")
        if wrong:
            c = F.translate(c, wrong, right)
        out.append((c if dtype == "string" else c.try_cast(dtype)).alias(name))
    return raw.select(*out)


def read_json_records(spark: SparkSession, path: str, schema: str, where: Column | str | None = None,
                      columns: list[str] | None = None, limit: int | None = None) -> DataFrame:
    """JSON records (one object per line, as landed from an API) with a filter,
    a projection and an optional row limit (the API's request cap)."""
    df = spark.read.schema(schema).json(path)
    if where is not None:
        df = df.filter(where)
    if columns:
        df = df.select(*columns)
    return df.limit(limit) if limit is not None else df


GEOJSON_SCHEMA = ("type string, features array<struct<type: string, id: string, properties: map<string, string>, "
                  "geometry: struct<type: string, coordinates: string>>>")


def read_geojson_polygons(spark: SparkSession, path: str, properties: list[str]) -> DataFrame:
    """One row per GeoJSON feature: its id, the listed properties and its
    outline as ``rings array<array<struct<x, y>>>`` (a MultiPolygon's parts
    become further rings), plus its bounding box."""
    doc = spark.read.option("multiLine", "true").schema(GEOJSON_SCHEMA).json(path)
    feats = doc.select(F.explode("features").alias("f"))
    poly = "array<array<array<double>>>"
    multi = "array<array<array<array<double>>>>"
    coords = F.col("f.geometry.coordinates")
    rings = F.when(F.col("f.geometry.type") == "Polygon", F.from_json(coords, poly)).when(
        F.col("f.geometry.type") == "MultiPolygon", F.flatten(F.from_json(coords, multi)))
    as_points = F.transform(rings, lambda r: F.transform(
        r, lambda p: F.struct(p[0].alias("x"), p[1].alias("y"))))
    out = feats.select(F.col("f.id").alias("feature_id"),
                       *[F.col("f.properties")[p].alias(p) for p in properties], as_points.alias("rings"))
    xs = F.transform(F.flatten("rings"), lambda p: p["x"])
    ys = F.transform(F.flatten("rings"), lambda p: p["y"])
    return out.select("*", F.array_min(xs).alias("min_x"), F.array_max(xs).alias("max_x"),
                      F.array_min(ys).alias("min_y"), F.array_max(ys).alias("max_y"))


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV output (one folder of part files)."""
    df.write.mode("overwrite").option("header", "true").csv(path)


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """One output folder per value of ``column``; a rerun replaces only the
    values present in ``df`` (dynamic partition overwrite)."""
    (df.repartition(column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
