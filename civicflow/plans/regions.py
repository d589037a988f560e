"""State outline file flattened to a state → region → division dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators.ordered import forward_fill_bounded
from civicflow.sources.tables import read_table

# Header rows read '<name> Region' or '<name> Division'; the text before the last
# such word is the name.
REGION_HEADER = r"^(.*)\s+Region$"
DIVISION_HEADER = r"^(.*)\s+Division$"


def region_hierarchy(outline: DataFrame) -> DataFrame:
    """One row per state with the region and division headers above it.

    The outline is a fixed-size dimension file (tens of rows), so the fill runs
    as one ordered window.
    """
    marked = outline.select(
        "line_no", "state_fips", "name",
        F.when(F.col("name").rlike(REGION_HEADER), F.regexp_extract("name", REGION_HEADER, 1)).alias("region"),
        F.when(F.col("name").rlike(DIVISION_HEADER), F.regexp_extract("name", DIVISION_HEADER, 1)).alias("division"),
    )
    filled = forward_fill_bounded(marked, ["region", "division"], order="line_no")
    return filled.filter(F.col("state_fips") != "00").select(
        F.col("name").alias("state"), "state_fips", "region", "division")


def region_hierarchy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per state with its region and division names, from the outline file."""
    return region_hierarchy(read_table(spark, data_dir, "region_outline"))


# Reference SQL (DuckDB) for the flattened outline.
REGION_HIERARCHY_SQL = r"""
WITH m AS (
  SELECT line_no, state_fips, name,
    CASE WHEN regexp_matches(name, '^(.*)\s+Region$') THEN regexp_extract(name, '^(.*)\s+Region$', 1) END AS r,
    CASE WHEN regexp_matches(name, '^(.*)\s+Division$') THEN regexp_extract(name, '^(.*)\s+Division$', 1) END AS d
  FROM region_outline
), f AS (
  SELECT line_no, state_fips, name,
    last_value(r IGNORE NULLS) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS region,
    last_value(d IGNORE NULLS) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS division
  FROM m
)
SELECT name AS state, state_fips, region, division FROM f WHERE state_fips <> '00'
"""
