"""Tables written in parts, of which a change replaces only those it touches.

Every change writes its parts to a new folder and then a manifest: the folder of
each part that makes up the table from now on.  Files of untouched parts stay
where they are.  A stop before the manifest is written leaves the table as it was,
and nothing that a reader may be using is overwritten or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.session import path_status

MANIFEST = "commit int, part long, folder int"


def manifest(spark: SparkSession, root: str) -> dict[int, int] | None:
    """The change that wrote each part of the table last, or None before the first one.

    There are as many entries as parts, so keep parts large.
    """
    if path_status(spark, f"{root}/manifests") is None:
        return None
    entries = spark.read.schema(MANIFEST).parquet(f"{root}/manifests/*")
    rows = entries.join(F.broadcast(entries.agg(F.max("commit").alias("commit"))), "commit").collect()
    return {r["part"]: r["folder"] for r in rows if r["part"] is not None} if rows else None


def read_parts(spark: SparkSession, root: str, schema: str, parts: list[int] | None = None) -> DataFrame | None:
    """The table, or only some of its parts, as of the last finished change; None before the first one."""
    current = manifest(spark, root)
    if current is None:
        return None
    paths = [f"{root}/data/commit={folder}/part={part}" for part, folder in current.items()
             if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def replace_parts(rows: DataFrame, root: str, part: str, spread: str, replaced: list[int] | None = None) -> None:
    """Writes ``rows`` as the new content of the parts in ``replaced`` (None: of the whole table).

    Column ``part`` holds each row's part; ``spread`` deals the rows of a part out to many tasks.
    """
    spark = rows.sparkSession
    before = manifest(spark, root) or {}
    # A stopped change may have left files in its folder, so a number is never used again.
    number = 1
    while path_status(spark, f"{root}/data/commit={number}") is not None:
        number += 1
    out = rows.withColumn("part", F.coalesce(F.col(part).cast("long"), F.lit(-1)))
    out.repartition("part", spread).write.partitionBy("part").parquet(f"{root}/data/commit={number}")
    written = {r["part"] for r in spark.read.parquet(f"{root}/data/commit={number}").select("part").distinct().collect()} \
        if rows.take(1) else set()
    kept = {} if replaced is None else {p: folder for p, folder in before.items() if p not in replaced}
    entries = [(number, p, folder) for p, folder in {**kept, **dict.fromkeys(written, number)}.items()]
    spark.createDataFrame(entries or [(number, None, None)], MANIFEST).coalesce(1).write.parquet(
        f"{root}/manifests/commit-{number}")
