"""City incident reports: current versions, rankings, period comparisons,
conditional shares, weekly series, and the block-group spatial enrichment.

Incidents arrive as a versioned feed (a later ``updated_on`` supersedes an
earlier row with the same id; exact copies repeat).  Every report here starts
from the current version of each incident.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions.columns import null_if_negative, percent, week_ending_monday
from civicflow.operators.dedup import latest_version
from civicflow.operators.joins import checked_broadcast
from civicflow.operators.ordered import top_n_per_group
from civicflow.operators.spatial import point_in_polygon_join
from civicflow.session import cut_lineage, output_dir
from civicflow.sources.parts import read_parts, replace_parts
from civicflow.sources.tables import read_table

DEMOGRAPHICS = ("total_population", "white_alone", "black_alone", "asian_alone", "hispanic_latino",
                "median_household_income", "avg_household_size_owner", "avg_household_size_renter")
RACE_COUNTS = ("white_alone", "black_alone", "asian_alone", "hispanic_latino")
FEED_START = dt.datetime(2017, 1, 1, 0, 0, 0)
FEED_END = dt.datetime(2018, 12, 31, 23, 59, 59)
# Incident columns the enrichment reads.
ENRICHMENT_INPUTS = ("location", "community_area", "block", "date", "description", "district",
                     "location_description", "primary_type", "ward")
INGEST_COLUMNS = ("id", "case_number", "date", "year", "primary_type", "description", "location_description",
                  "arrest", "domestic", "district", "ward", "community_area", "community", "block",
                  "updated_on", "x", "y")
CURRENT_SCHEMA = (
    "id BIGINT, case_number STRING, date TIMESTAMP_NTZ, year INT, primary_type STRING, description STRING, "
    "location_description STRING, arrest BOOLEAN, domestic BOOLEAN, district STRING, ward STRING, "
    "community_area STRING, community STRING, block STRING, updated_on TIMESTAMP_NTZ, x DOUBLE, y DOUBLE")
HISTORY_SCHEMA = (
    "id BIGINT, version INT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, date TIMESTAMP_NTZ, "
    "primary_type STRING, description STRING, arrest BOOLEAN, community_area STRING")
HISTORY_COLUMNS = tuple(part.split()[0] for part in HISTORY_SCHEMA.split(", "))


# Building blocks.

def current_incidents(incidents: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest version of every incident id (exact repeats collapse).

    Pass the ``columns`` a report needs: the version pick carries whole rows,
    so naming them keeps the Parquet scan to those columns.
    """
    if columns is not None:
        keep = [c for c in dict.fromkeys(["id", "updated_on", *columns])]
        incidents = incidents.select(*keep)
    return latest_version(incidents, "id", "updated_on")


def with_community(df: DataFrame, areas: DataFrame, source: str = "community_area",
                   target: str = "community") -> DataFrame:
    """Community name for an area code (exact match); unknown codes pass through."""
    dim = areas.select(F.col("area_numbe").alias("_area"), F.col("community").alias("_name"))
    joined = df.join(checked_broadcast(dim), F.col(source) == F.col("_area"), "left")
    return joined.withColumn(target, F.coalesce(F.col("_name"), F.col(source))).drop("_area", "_name")


def point_columns(df: DataFrame) -> DataFrame:
    """x and y from the location's first two coordinates (NULL when absent)."""
    coords = F.col("location.coordinates")
    ok = F.col("location").isNotNull() & coords.isNotNull() & (F.size(coords) >= 2)
    return df.withColumn("x", F.when(ok, coords[0])).withColumn("y", F.when(ok, coords[1]))


def block_group_key(polygons: DataFrame) -> DataFrame:
    return polygons.withColumn("bgid", F.concat("statefp", "countyfp", "tractce", "blkgrpce"))


def census_key(bg_census: DataFrame) -> DataFrame:
    return bg_census.withColumn("bgid", F.concat("state", "county", "tract", "block_group"))


def event_year(c: str = "date"):
    return F.year(F.col(c))


# Rankings and counts.

def top_areas_by_year(current: DataFrame, areas: DataFrame, k: int = 40) -> DataFrame:
    named = with_community(current, areas).filter(F.col("community").isNotNull())
    counts = named.groupBy(event_year().alias("year"), "community").agg(F.count(F.lit(1)).alias("incidents"))
    top = top_n_per_group(counts, ["year"], [F.desc("incidents"), F.asc("community")], k)
    return top.select("year", F.col("rank").cast("int"), "community", "incidents")


def yearly_type_counts(current: DataFrame) -> DataFrame:
    return (current.filter(F.col("description").isNotNull())
            .groupBy(event_year().alias("year"), "description").agg(F.count(F.lit(1)).alias("incidents")))


def top_descriptions_per_year(current: DataFrame, k: int = 15) -> DataFrame:
    top = top_n_per_group(yearly_type_counts(current), ["year"], [F.desc("incidents"), F.asc("description")], k)
    return top.select("year", F.col("rank").cast("int"), "description", "incidents")


def top_types_per_area(current: DataFrame, areas: DataFrame, n: int = 5) -> DataFrame:
    named = with_community(current, areas).filter(F.col("community").isNotNull())
    counts = named.groupBy("community", event_year().alias("year"), "description").agg(
        F.count(F.lit(1)).alias("incidents"))
    top = top_n_per_group(counts, ["community", "year"], [F.desc("incidents"), F.asc("description")], n)
    return top.select("community", "year", F.col("rank").cast("int"), "description", "incidents")


def area_year_change(current: DataFrame, areas: DataFrame, first: int = 2017, second: int = 2018) -> DataFrame:
    named = with_community(current, areas).filter(F.col("community").isNotNull())
    y = event_year()
    counts = named.groupBy("community").agg(
        F.nullif(F.count_if(y == first), F.lit(0)).alias(f"n_{first}"),
        F.nullif(F.count_if(y == second), F.lit(0)).alias(f"n_{second}"))
    counts = counts.filter(F.col(f"n_{first}").isNotNull() | F.col(f"n_{second}").isNotNull())
    diff = F.col(f"n_{second}") - F.col(f"n_{first}")
    return counts.select("community", f"n_{first}", f"n_{second}", diff.alias("diff"),
                         F.try_divide(F.lit(100.0) * diff, F.col(f"n_{first}")).alias("pct_change"))


def median_area_change(changes: DataFrame) -> DataFrame:
    """The median community's change, each community counting once; one row even without communities."""
    return changes.agg(F.count(F.lit(1)).alias("communities"), F.median("diff").alias("diff_median"),
                       F.median("pct_change").alias("pct_change_median"))


def _in_window(ts, year: int, start: tuple[int, int], end: tuple[int, int]):
    lo = dt.datetime(year, start[0], start[1])
    hi = dt.datetime(year, end[0], end[1])
    return F.col(ts).between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz"))


def same_window_change(current: DataFrame, start=(7, 1), end=(7, 26), marker: str = "AGG",
                       first: int = 2017, second: int = 2018) -> DataFrame:
    """Incidents per type in the same calendar window of two years, all and
    aggravated only (description contains ``marker``)."""
    agg = F.col("description").contains(marker)
    w1, w2 = _in_window("date", first, start, end), _in_window("date", second, start, end)
    per_type = current.groupBy("primary_type").agg(
        F.count_if(w1).alias("a1"), F.count_if(w2).alias("a2"),
        F.count_if(w1 & agg).alias("g1"), F.count_if(w2 & agg).alias("g2"))
    rows = F.array(
        F.struct(F.lit(False).alias("aggravated_only"), F.col("a1").alias("n1"), F.col("a2").alias("n2")),
        F.struct(F.lit(True).alias("aggravated_only"), F.col("g1").alias("n1"), F.col("g2").alias("n2")))
    long = per_type.select("primary_type", F.inline(rows))
    pct = F.when(F.col("n1") != 0, F.bround(F.lit(100.0) * (F.col("n2") - F.col("n1")) / F.col("n1"), 2))
    return long.select("primary_type", "aggravated_only", F.col("n1").alias(f"n_{first}"),
                       F.col("n2").alias(f"n_{second}"), pct.alias("pct_change"))


def year_to_date_change(current: DataFrame, end=(7, 26), first: int = 2017, second: int = 2018) -> DataFrame:
    rows = current.filter(F.col("description").isNotNull())
    out = rows.agg(F.count_if(_in_window("date", first, (1, 1), end)).alias(f"n_{first}"),
                   F.count_if(_in_window("date", second, (1, 1), end)).alias(f"n_{second}"))
    n1, n2 = F.col(f"n_{first}"), F.col(f"n_{second}")
    return out.select(n1, n2, F.when(n1 != 0, F.bround(F.lit(100.0) * (n2 - n1) / n1, 2)).alias("pct_change"))


def area_share_gap(current: DataFrame, primary_type: str = "THEFT", group_a=("3",),
                   group_b=("26", "27")) -> DataFrame:
    rows = current.filter((F.col("primary_type") == primary_type) & F.col("community_area").isNotNull())
    counts = rows.agg(F.count_if(F.col("community_area").isin(*group_a)).alias("a_count"),
                      F.count_if(F.col("community_area").isin(*group_b)).alias("b_count"),
                      F.count(F.lit(1)).alias("total"))
    a_pct = F.try_divide(F.lit(100.0) * F.col("a_count"), F.col("total"))
    b_pct = F.try_divide(F.lit(100.0) * F.col("b_count"), F.col("total"))
    return counts.select("a_count", "b_count", "total", a_pct.alias("a_pct"), b_pct.alias("b_pct"),
                         F.bround(b_pct - a_pct, 2).alias("gap"))


def area_type_posterior(current: DataFrame) -> DataFrame:
    """P(area | type) by Bayes' rule from table counts.

    The pair counts are partially aggregated; the per-area and per-type totals
    are grouped sums over that (area x type) table, and the grand total is a
    single number."""
    rows = current.filter(F.col("community_area").isNotNull() & F.col("primary_type").isNotNull())
    pairs = rows.groupBy("community_area", "primary_type").agg(F.count(F.lit(1)).alias("incidents"))
    pairs = cut_lineage(pairs)
    total = pairs.agg(F.sum("incidents")).first()[0] or 0
    n_a = pairs.groupBy("community_area").agg(F.sum("incidents").alias("_na"))
    n_t = pairs.groupBy("primary_type").agg(F.sum("incidents").alias("_nt"))
    out = pairs.join(n_a, "community_area").join(n_t, "primary_type")
    n = F.lit(float(total))
    likelihood, prior, evidence = F.col("incidents") / F.col("_na"), F.col("_na") / n, F.col("_nt") / n
    return out.select("community_area", "primary_type", "incidents", likelihood.alias("likelihood"),
                      prior.alias("prior"), evidence.alias("evidence"),
                      (likelihood * prior / evidence).alias("posterior"))


def weekly_counts(current: DataFrame, after: dt.datetime = dt.datetime(2017, 2, 1)) -> DataFrame:
    """Incidents per week ending Monday; weeks without incidents inside the
    covered range appear with 0 (a generated spine, left-joined)."""
    rows = current.filter(F.col("date") > F.lit(after).cast("timestamp_ntz"))
    counts = rows.groupBy(week_ending_monday("date").alias("week")).agg(F.count(F.lit(1)).alias("incidents"))
    return fill_weeks(counts)


def fill_weeks(counts: DataFrame) -> DataFrame:
    """Add zero rows for the missing Mondays between the first and last week.

    The weekly counts (one row per week) are materialised once, so the range
    and the join read them instead of recomputing the incident pipeline."""
    counts = cut_lineage(counts)
    bounds = counts.agg(F.min("week").alias("lo"), F.max("week").alias("hi")).first()
    spark = counts.sparkSession
    if bounds["lo"] is None:
        return spark.createDataFrame([], "week date, incidents bigint")
    spine = spark.range(1).select(F.explode(F.sequence(
        F.lit(bounds["lo"]), F.lit(bounds["hi"]), F.expr("INTERVAL 7 DAYS"))).alias("week"))
    return spine.join(counts, "week", "left").select(
        "week", F.coalesce(F.col("incidents"), F.lit(0)).cast("long").alias("incidents"))


# Spatial enrichment.

def located_points(current: DataFrame) -> DataFrame:
    """Current incidents that carry a location, with point coordinates."""
    return point_columns(current.filter(F.col("location").isNotNull()))


def match_block_groups(points: DataFrame, polygons: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Every (incident, containing block group) pair; unmatched points keep one
    row with NULL bgid."""
    return point_in_polygon_join(points, "x", "y", block_group_key(polygons).select("bgid", "rings"),
                                 "bgid", "rings", cell_size)


def incident_block_groups(current: DataFrame, polygons: DataFrame) -> DataFrame:
    return match_block_groups(located_points(current).select("id", "x", "y"), polygons)


def enrich(matched: DataFrame, bg_census: DataFrame, areas: DataFrame) -> DataFrame:
    """Attach block-group demographics to matched incidents (see module doc)."""
    demo = census_key(bg_census).select("bgid", *DEMOGRAPHICS)
    rows = matched.filter(F.col("bgid").isNotNull()).join(checked_broadcast(demo), "bgid", "left")
    rows = rows.filter(F.col("total_population").isNotNull())
    masked = rows.select("*", *[null_if_negative(c).alias(f"_m_{c}") for c in DEMOGRAPHICS])
    pop = F.col("_m_total_population")
    out = masked.select(
        "*", *[(percent(F.col(f"_m_{c}"), pop, 2) if c in RACE_COUNTS else F.col(f"_m_{c}")).alias(f"_o_{c}")
               for c in DEMOGRAPHICS])
    out = with_community(out, areas, "community_area", "_community")
    keep = [c for c in matched.columns if c not in DEMOGRAPHICS and c not in ("x", "y", "community_area")]
    return out.select(*keep, F.col("_community").alias("community_area"),
                      *[F.col(f"_o_{c}").alias(c) for c in DEMOGRAPHICS])


ENRICHED_COLUMNS = ("id", "community_area", "block", "date", "description", "district", "location_description",
                    "primary_type", "ward", "bgid", *DEMOGRAPHICS)


def incident_enrichment(current: DataFrame, polygons: DataFrame, bg_census: DataFrame,
                        areas: DataFrame) -> DataFrame:
    points = located_points(current).select(
        "id", "x", "y", "community_area", "block", "date", "description", "district",
        "location_description", "primary_type", "ward")
    return enrich(match_block_groups(points, polygons), bg_census, areas).select(*ENRICHED_COLUMNS)


AREA_SUMS = ("total_population", *RACE_COUNTS)


def incident_area_demographics(enriched: DataFrame, bg_census: DataFrame) -> DataFrame:
    """People living in the block groups with incidents, summed per community.

    A block group counts once in every community that has an incident in it.
    Missing and negative counts are skipped.  The narrow spatial matches are
    written once, as both the incident counts and the sums read them.
    """
    matches = cut_lineage(enriched.filter(F.col("community_area").isNotNull()).select(
        F.col("community_area").alias("community"), "bgid", "id"))
    incidents = matches.select("community", "id").distinct().groupBy("community").agg(
        F.count(F.lit(1)).alias("incidents"))
    people = census_key(bg_census).select("bgid", *[null_if_negative(c).cast("double").alias(c) for c in AREA_SUMS])
    sums = matches.select("community", "bgid").distinct().join(checked_broadcast(people), "bgid", "left").groupBy(
        "community").agg(F.countDistinct("bgid").alias("block_groups"), *[F.sum(c).alias(c) for c in AREA_SUMS])
    return incidents.join(sums, "community").select("community", "incidents", "block_groups", *AREA_SUMS)


def enrichment_drops(current: DataFrame, polygons: DataFrame, bg_census: DataFrame) -> DataFrame:
    """Every current incident the enrichment leaves out, with the first reason."""
    pts = point_columns(current).select("id", "date", "primary_type", "x", "y")
    located = pts.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    matched = match_block_groups(located.select("id", "x", "y"), polygons)
    return _drops_from_matches(pts, matched, bg_census)


DROP_REASONS = ("no_location", "no_block_group", "no_demographics")


def _drops_from_matches(points: DataFrame, matched: DataFrame, bg_census: DataFrame) -> DataFrame:
    """Reasons for the incidents of ``points`` that have no enriched row, given
    their block-group matches."""
    demo = census_key(bg_census).filter(F.col("total_population").isNotNull()).select(
        "bgid", F.lit(True).alias("_has_demo"))
    per_id = matched.select("id", "bgid").join(checked_broadcast(demo), "bgid", "left").groupBy("id").agg(
        F.max(F.col("bgid").isNotNull()).alias("_in_bg"),
        F.max(F.coalesce(F.col("_has_demo"), F.lit(False))).alias("_demo"))
    status = points.select("id", "date", "primary_type", "x", "y").join(per_id, "id", "left")
    reason = (F.when(F.col("x").isNull() | F.col("y").isNull(), F.lit("no_location"))
              .when(~F.col("_in_bg"), F.lit("no_block_group"))
              .when(~F.col("_demo"), F.lit("no_demographics")))
    return status.select("id", "date", "primary_type", reason.alias("reason")).filter(F.col("reason").isNotNull())


def block_group_rates(current: DataFrame, polygons: DataFrame, bg_census: DataFrame,
                      years=(2017, 2018)) -> DataFrame:
    points = located_points(current).select("id", "x", "y", event_year().alias("year"))
    matched = match_block_groups(points, polygons).filter(F.col("bgid").isNotNull())
    counts = matched.groupBy("bgid", "year").agg(F.count(F.lit(1)).alias("incidents"))
    spine = block_group_key(polygons).select("bgid", F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))
    pop = census_key(bg_census).select("bgid", null_if_negative("total_population").alias("total_population"))
    out = spine.join(counts, ["bgid", "year"], "left").join(checked_broadcast(pop), "bgid", "left")
    incidents = F.coalesce(F.col("incidents"), F.lit(0)).cast("long")
    rate = F.when(F.col("total_population") != 0, F.lit(1000.0) * incidents / F.col("total_population"))
    return out.select("bgid", F.col("year").cast("int"), incidents.alias("incidents"), "total_population",
                      rate.alias("rate_per_1000"))


def block_group_type_distribution(current: DataFrame, polygons: DataFrame) -> DataFrame:
    points = located_points(current).select("id", "x", "y", "primary_type")
    matched = match_block_groups(points, polygons).filter(F.col("bgid").isNotNull())
    counts = matched.groupBy("bgid", "primary_type").agg(F.count(F.lit(1)).alias("incidents"))
    total = F.sum("incidents").over(Window.partitionBy("bgid"))
    return counts.select("bgid", "primary_type", "incidents",
                         F.bround(F.lit(100.0) * F.col("incidents") / total, 2).alias("pct"))


def demographic_median_profile(enriched: DataFrame, approximate: bool = False,
                               accuracy: int = 100_000) -> DataFrame:
    """Median of each demographic per offence type and year.

    Incidents are counted per type, year and set of demographics first.  These
    come from the block-group census, so at most as many counts as there are
    block groups go into one exact median, weighted by frequency, however many
    incidents there are.  ``approximate`` feeds every incident to a fixed-size
    quantile sketch per group instead.
    """
    group = ["primary_type", event_year().alias("year")]
    measures = F.inline(F.array(*[
        F.struct(F.lit(c).alias("demographic"), F.col(c).cast("double").alias("value")) for c in DEMOGRAPHICS]))
    if approximate:
        long, median = enriched.select(*group, measures), F.percentile_approx("value", 0.5, accuracy)
    else:
        counts = enriched.groupBy(*group, *DEMOGRAPHICS).agg(F.count(F.lit(1)).alias("incidents"))
        long = counts.select("primary_type", "year", "incidents", measures)
        median = F.percentile("value", 0.5, F.col("incidents"))
    return long.groupBy("primary_type", "year", "demographic").agg(median.cast("double").alias("median"))


def ingest(incidents: DataFrame, areas: DataFrame, start: dt.datetime = FEED_START,
           end: dt.datetime = FEED_END) -> DataFrame:
    """Current table of a feed: in-range rows, latest version per id, point
    coordinates and community names."""
    in_range = incidents.filter(F.col("date").between(F.lit(start).cast("timestamp_ntz"),
                                                      F.lit(end).cast("timestamp_ntz")))
    cur = point_columns(current_incidents(in_range))
    return with_community(cur, areas).select(*INGEST_COLUMNS)


def read_current_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The current table as of its last finished merge, or None before the first one."""
    return read_parts(spark, root, CURRENT_SCHEMA)


def merge_into_current(updates: DataFrame, root: str) -> DataFrame:
    """Merge new current rows into the table below ``root`` and return it.

    Per id the newer ``updated_on`` wins.  Only the years that gain or lose a row
    are written again; a feed without news writes nothing.
    """
    spark = updates.sparkSession
    existing = read_current_table(spark, root)
    updates = cut_lineage(updates)
    if existing is None:
        replace_parts(updates, root, "year", "id")
        return read_current_table(spark, root)
    held = existing.select("id", F.col("updated_on").alias("_held"), F.col("year").alias("_held_year"))
    news = cut_lineage(updates.join(held, "id", "left").where(
        F.col("_held").isNull() | (F.col("updated_on") > F.col("_held"))))
    changed = [r["part"] for r in news.select(F.explode(F.array(
        F.coalesce("year", F.lit(-1)), F.when(F.col("_held").isNotNull(), F.coalesce("_held_year", F.lit(-1))))).alias(
        "part")).where("part IS NOT NULL").distinct().collect()]
    if changed:
        kept = read_parts(spark, root, CURRENT_SCHEMA, changed).join(news.select("id"), "id", "left_anti")
        replace_parts(kept.select(*INGEST_COLUMNS).unionByName(news.select(*INGEST_COLUMNS)), root, "year", "id", changed)
    return read_current_table(spark, root)


def validity_intervals(versions: DataFrame) -> DataFrame:
    """Numbers the versions of each incident and ends each one where the next begins.

    Needs one row per ``id`` and ``valid_from``.
    """
    order = Window.partitionBy("id").orderBy("valid_from")
    return versions.withColumn("version", F.row_number().over(order)).withColumn(
        "valid_to", F.lead("valid_from").over(order)).select(*HISTORY_COLUMNS)


def merge_into_history(incidents: DataFrame, root: str, ids_per_part: int = 1_000_000) -> DataFrame:
    """Add every version in ``incidents`` to the history table below ``root`` and return it.

    Versions may arrive in any order: a later one closes the one it replaces, and
    one that arrives late takes its place between its neighbours.  The table is
    written in ranges of ids; feeds mostly touch recent ids, and only the ranges
    they touch are written again.
    """
    spark = incidents.sparkSession
    copied = [c for c in HISTORY_COLUMNS if c not in ("id", "version", "valid_from", "valid_to")]
    arrived = incidents.select("id", F.col("updated_on").alias("valid_from"), *copied).dropDuplicates(["id", "valid_from"])
    part = F.floor(F.col("id") / ids_per_part)
    existing = read_parts(spark, root, HISTORY_SCHEMA)
    if existing is None:
        replace_parts(validity_intervals(arrived).withColumn("_range", part), root, "_range", "id")
        return read_parts(spark, root, HISTORY_SCHEMA)
    news = cut_lineage(arrived.join(existing.select("id", "valid_from"), ["id", "valid_from"], "left_anti"))
    changed = [r["part"] for r in news.select(part.alias("part")).distinct().collect()]
    if changed:
        kept = read_parts(spark, root, HISTORY_SCHEMA, changed).select("id", "valid_from", *copied)
        replace_parts(validity_intervals(kept.unionByName(news)).withColumn("_range", part), root, "_range", "id", changed)
    return read_parts(spark, root, HISTORY_SCHEMA)


# Jobs over a folder of input tables.

def _current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return current_incidents(read_table(spark, data_dir, "incidents"), list(columns))


def _areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "community_areas")


def top_areas_by_year_job(spark, data_dir):
    """The forty communities with the most current incidents in each year."""
    return top_areas_by_year(_current(spark, data_dir, "date", "community_area"), _areas(spark, data_dir))


def yearly_type_counts_job(spark, data_dir):
    """Current incidents per year and offence description."""
    return yearly_type_counts(_current(spark, data_dir, "date", "description"))


def top_descriptions_per_year_job(spark, data_dir):
    """The fifteen most frequent offence descriptions in each year."""
    return top_descriptions_per_year(_current(spark, data_dir, "date", "description"))


def top_types_per_area_job(spark, data_dir):
    """The five most frequent offence descriptions per community and year."""
    current = _current(spark, data_dir, "date", "community_area", "description")
    return top_types_per_area(current, _areas(spark, data_dir))


def area_year_change_job(spark, data_dir):
    """Incidents per community in 2017 and 2018 side by side, with difference and percentage change."""
    return area_year_change(_current(spark, data_dir, "date", "community_area"), _areas(spark, data_dir))


def median_area_change_job(spark, data_dir):
    """How incidents changed in the median community between 2017 and 2018."""
    return median_area_change(area_year_change_job(spark, data_dir))


def incident_area_demographics_job(spark, data_dir):
    """Per community, its incidents and the people living in the block groups where they happened."""
    census = read_table(spark, data_dir, "bg_census")
    enriched = incident_enrichment(_current(spark, data_dir, *ENRICHMENT_INPUTS),
                                   read_table(spark, data_dir, "block_groups"), census, _areas(spark, data_dir))
    return incident_area_demographics(enriched, census)


def same_window_change_job(spark, data_dir):
    """Change in incidents per type between the same July window of 2017 and 2018, all and aggravated."""
    return same_window_change(_current(spark, data_dir, "date", "primary_type", "description"))


def year_to_date_change_job(spark, data_dir):
    """Change in incidents from 1 January to 26 July, 2017 against 2018."""
    return year_to_date_change(_current(spark, data_dir, "date", "description"))


def area_share_gap_job(spark, data_dir):
    """Share of thefts reported from two groups of community areas, and the gap between them."""
    return area_share_gap(_current(spark, data_dir, "primary_type", "community_area"))


def area_type_posterior_job(spark, data_dir):
    """P(community area | offence type) by Bayes' rule over table counts."""
    return area_type_posterior(_current(spark, data_dir, "community_area", "primary_type"))


def weekly_counts_job(spark, data_dir):
    """Current incidents per week ending Monday, with empty weeks as zero."""
    return weekly_counts(_current(spark, data_dir, "date"))


def incident_block_groups_job(spark, data_dir):
    """Every located current incident matched to the block groups containing it (unmatched kept)."""
    return incident_block_groups(_current(spark, data_dir, "location"), read_table(spark, data_dir, "block_groups"))


def enrich_with_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Write the enriched incident table, the quarantine of dropped incidents
    beside it and the drop counts per reason; returns the folder holding them.

    The spatial match is computed once and materialised in the checkpoint
    folder; the enriched table and the quarantine are both derived from it.
    """
    current = _current(spark, data_dir, *ENRICHMENT_INPUTS)
    polygons = read_table(spark, data_dir, "block_groups")
    census = read_table(spark, data_dir, "bg_census")
    points = point_columns(current).select(
        "id", "x", "y", "community_area", "block", "date", "description", "district",
        "location_description", "primary_type", "ward", F.col("location").isNotNull().alias("_located"))
    located = points.filter(F.col("_located"))
    matched = cut_lineage(match_block_groups(located.drop("_located"), polygons))
    enriched = enrich(matched, census, _areas(spark, data_dir)).select(*ENRICHED_COLUMNS)
    drops = _drops_from_matches(points, matched, census)
    # Every run has a folder of its own, so results of earlier runs stay readable.
    root = out_dir or output_dir(spark, "incident_enrichment", fresh=True)
    enriched.write.parquet(f"{root}/enriched")
    drops.write.parquet(f"{root}/quarantine")
    counts = [F.count_if(F.col("reason") == r).alias(r) for r in DROP_REASONS]
    spark.read.parquet(f"{root}/quarantine").agg(*counts).select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(r).alias("rows")) for r in DROP_REASONS]))).write.parquet(
        f"{root}/drop_counts")
    return root


def incident_enrichment_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enriched incident table, written with its quarantine rows and drop counts."""
    root = enrich_with_quarantine(spark, data_dir, out_dir)
    return spark.read.parquet(f"{root}/enriched").select(*ENRICHED_COLUMNS)


def enrichment_drops_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine report: current incidents the enrichment leaves out, with the
    first reason; written beside the enriched table."""
    root = enrich_with_quarantine(spark, data_dir, out_dir)
    return spark.read.parquet(f"{root}/quarantine").select("id", "date", "primary_type", "reason")


def block_group_rates_job(spark, data_dir):
    """Incidents per thousand residents for every block group and year."""
    current = _current(spark, data_dir, "location", "date")
    return block_group_rates(current, read_table(spark, data_dir, "block_groups"),
                             read_table(spark, data_dir, "bg_census"))


def block_group_type_distribution_job(spark, data_dir):
    """Share of each block group's incidents that falls in each offence type."""
    current = _current(spark, data_dir, "location", "primary_type")
    return block_group_type_distribution(current, read_table(spark, data_dir, "block_groups"))


def _enriched(spark, data_dir):
    return incident_enrichment(_current(spark, data_dir, *ENRICHMENT_INPUTS),
                               read_table(spark, data_dir, "block_groups"), read_table(spark, data_dir, "bg_census"),
                               _areas(spark, data_dir))


def demographic_median_profile_job(spark, data_dir):
    """Exact median block-group demographics per offence type and year."""
    return demographic_median_profile(_enriched(spark, data_dir))


def approx_demographic_profile_job(spark, data_dir):
    """The same medians from a fixed-size quantile sketch, for very large inputs."""
    return demographic_median_profile(_enriched(spark, data_dir), approximate=True)


def _kept_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of a table that later runs over the same input folder continue."""
    return output_dir(spark, f"{name}-{hashlib.sha1(data_dir.encode()).hexdigest()[:10]}")


def incident_ingest_job(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the feed into the current-incident table (partitioned by year)."""
    updates = ingest(read_table(spark, data_dir, "incidents"), _areas(spark, data_dir))
    return merge_into_current(updates, table_path or _kept_table(spark, data_dir, "current-incidents"))


def incident_history_job(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Every version of each incident with the time it was valid."""
    return merge_into_history(read_table(spark, data_dir, "incidents"),
                              table_path or _kept_table(spark, data_dir, "incident-history"))


# Reference SQL (DuckDB, one view per input table).

CURRENT_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) AS _rn FROM incidents) WHERE _rn = 1
"""

NAMED_SQL = f"""
SELECT c.*, coalesce(a.community, c.community_area) AS community
FROM ({CURRENT_SQL}) c LEFT JOIN community_areas a ON c.community_area = a.area_numbe
"""

TOP_AREAS_BY_YEAR_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, community, incidents FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY incidents DESC, community) AS rank FROM (
    SELECT year(date) AS year, community, count(*) AS incidents FROM ({NAMED_SQL})
    WHERE community IS NOT NULL GROUP BY ALL)) WHERE rank <= 40
"""

YEARLY_TYPE_COUNTS_SQL = f"""
SELECT year(date) AS year, description, count(*) AS incidents FROM ({CURRENT_SQL})
WHERE description IS NOT NULL GROUP BY ALL
"""

TOP_DESCRIPTIONS_PER_YEAR_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, description, incidents FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY incidents DESC, description) AS rank
  FROM ({YEARLY_TYPE_COUNTS_SQL})) WHERE rank <= 15
"""

TOP_TYPES_PER_AREA_SQL = f"""
SELECT community, year, CAST(rank AS INTEGER) AS rank, description, incidents FROM (
  SELECT *, row_number() OVER (PARTITION BY community, year ORDER BY incidents DESC, description) AS rank FROM (
    SELECT community, year(date) AS year, description, count(*) AS incidents FROM ({NAMED_SQL})
    WHERE community IS NOT NULL GROUP BY ALL)) WHERE rank <= 5
"""

AREA_YEAR_CHANGE_SQL = f"""
SELECT community, n_2017, n_2018, n_2018 - n_2017 AS diff, 100.0 * (n_2018 - n_2017) / n_2017 AS pct_change
FROM (SELECT community, nullif(count(*) FILTER (WHERE year(date) = 2017), 0) AS n_2017,
             nullif(count(*) FILTER (WHERE year(date) = 2018), 0) AS n_2018
      FROM ({NAMED_SQL}) WHERE community IS NOT NULL GROUP BY community)
WHERE n_2017 IS NOT NULL OR n_2018 IS NOT NULL
"""

MEDIAN_AREA_CHANGE_SQL = f"""
SELECT count(*) AS communities, median(diff) AS diff_median, median(pct_change) AS pct_change_median
FROM ({AREA_YEAR_CHANGE_SQL})
"""

SAME_WINDOW_CHANGE_SQL = f"""
WITH c AS ({CURRENT_SQL}),
t AS (SELECT DISTINCT primary_type FROM c),
f AS (SELECT unnest([false, true]) AS aggravated_only),
n AS (
  SELECT t.primary_type, f.aggravated_only,
    (SELECT count(*) FROM c WHERE c.primary_type = t.primary_type
       AND date BETWEEN TIMESTAMP '2017-07-01 00:00:00' AND TIMESTAMP '2017-07-26 00:00:00'
       AND (NOT f.aggravated_only OR contains(description, 'AGG'))) AS n_2017,
    (SELECT count(*) FROM c WHERE c.primary_type = t.primary_type
       AND date BETWEEN TIMESTAMP '2018-07-01 00:00:00' AND TIMESTAMP '2018-07-26 00:00:00'
       AND (NOT f.aggravated_only OR contains(description, 'AGG'))) AS n_2018
  FROM t, f)
SELECT primary_type, aggravated_only, n_2017, n_2018,
  CASE WHEN n_2017 <> 0 THEN round_even(100.0 * (n_2018 - n_2017) / n_2017, 2) END AS pct_change FROM n
"""

YEAR_TO_DATE_CHANGE_SQL = f"""
SELECT n_2017, n_2018, CASE WHEN n_2017 <> 0 THEN round_even(100.0 * (n_2018 - n_2017) / n_2017, 2) END AS pct_change
FROM (SELECT
  count(*) FILTER (WHERE date BETWEEN TIMESTAMP '2017-01-01 00:00:00' AND TIMESTAMP '2017-07-26 00:00:00') AS n_2017,
  count(*) FILTER (WHERE date BETWEEN TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2018-07-26 00:00:00') AS n_2018
  FROM ({CURRENT_SQL}) WHERE description IS NOT NULL)
"""

AREA_SHARE_GAP_SQL = f"""
SELECT a_count, b_count, total, 100.0 * a_count / nullif(total, 0) AS a_pct, 100.0 * b_count / nullif(total, 0) AS b_pct,
       round_even(100.0 * b_count / nullif(total, 0) - 100.0 * a_count / nullif(total, 0), 2) AS gap
FROM (SELECT count(*) FILTER (WHERE community_area IN ('3')) AS a_count,
             count(*) FILTER (WHERE community_area IN ('26', '27')) AS b_count, count(*) AS total
      FROM ({CURRENT_SQL}) WHERE primary_type = 'THEFT' AND community_area IS NOT NULL)
"""

AREA_TYPE_POSTERIOR_SQL = f"""
WITH p AS (SELECT community_area, primary_type, count(*) AS incidents FROM ({CURRENT_SQL})
           WHERE community_area IS NOT NULL AND primary_type IS NOT NULL GROUP BY ALL),
w AS (SELECT *, sum(incidents) OVER (PARTITION BY community_area) AS na,
             sum(incidents) OVER (PARTITION BY primary_type) AS nt, sum(incidents) OVER () AS n FROM p)
SELECT community_area, primary_type, incidents, incidents / na AS likelihood, na / n AS prior, nt / n AS evidence,
       (incidents / na) * (na / n) / (nt / n) AS posterior FROM w
"""

WEEKLY_COUNTS_SQL = f"""
WITH c AS (SELECT CAST(date AS DATE) AS d FROM ({CURRENT_SQL}) WHERE date > TIMESTAMP '2017-02-01 00:00:00'),
w AS (SELECT CAST(d + ((8 - isodow(d)) % 7) * INTERVAL 1 DAY AS DATE) AS week FROM c),
n AS (SELECT week, count(*) AS incidents FROM w GROUP BY week),
s AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM n)
SELECT s.week, coalesce(n.incidents, 0) AS incidents FROM s LEFT JOIN n ON s.week = n.week
"""

_EDGES_SQL = ("flatten(list_transform(rings, lambda r: list_transform(range(1, len(r)), lambda i: "
              "struct_pack(x1 := r[i].x, y1 := r[i].y, x2 := r[i + 1].x, y2 := r[i + 1].y))))")

MATCHES_SQL = f"""
WITH c AS ({CURRENT_SQL}),
pts AS (SELECT id, CASE WHEN len(location.coordinates) >= 2 THEN location.coordinates[1] END AS x,
               CASE WHEN len(location.coordinates) >= 2 THEN location.coordinates[2] END AS y
        FROM c WHERE location IS NOT NULL),
poly AS (SELECT statefp || countyfp || tractce || blkgrpce AS bgid, {_EDGES_SQL} AS edges,
                list_min(list_transform(flatten(rings), lambda p: p.x)) AS minx,
                list_max(list_transform(flatten(rings), lambda p: p.x)) AS maxx,
                list_min(list_transform(flatten(rings), lambda p: p.y)) AS miny,
                list_max(list_transform(flatten(rings), lambda p: p.y)) AS maxy FROM block_groups),
cand AS (SELECT pts.id, pts.x, pts.y, poly.bgid, poly.edges FROM pts JOIN poly
         ON pts.x BETWEEN poly.minx AND poly.maxx AND pts.y BETWEEN poly.miny AND poly.maxy),
hit AS (SELECT id, x, y, bgid FROM cand WHERE
  len(list_filter(edges, lambda e: (e.x2 - e.x1) * (y - e.y1) - (e.y2 - e.y1) * (x - e.x1) = 0
        AND x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
        AND y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))) > 0
  OR len(list_filter(edges, lambda e: ((e.y1 > y) <> (e.y2 > y))
        AND x < (e.x2 - e.x1) * (y - e.y1) / (e.y2 - e.y1) + e.x1)) % 2 = 1)
SELECT pts.id, pts.x, pts.y, hit.bgid FROM pts LEFT JOIN hit ON pts.id = hit.id
"""

INCIDENT_BLOCK_GROUPS_SQL = MATCHES_SQL

_DEMO_MASKED = ", ".join(
    (f"round_even(100.0 * CASE WHEN d.{c} >= 0 THEN d.{c} END / nullif(CASE WHEN d.total_population >= 0 "
     f"THEN d.total_population END, 0), 2) AS {c}") if c in RACE_COUNTS
    else f"CASE WHEN d.{c} >= 0 THEN d.{c} END AS {c}" for c in DEMOGRAPHICS)

INCIDENT_ENRICHMENT_SQL = f"""
WITH m AS ({MATCHES_SQL}),
d AS (SELECT state || county || tract || block_group AS bgid, * FROM bg_census)
SELECT c.id, coalesce(a.community, c.community_area) AS community_area, c.block, c.date, c.description,
       c.district, c.location_description, c.primary_type, c.ward, m.bgid, {_DEMO_MASKED}
FROM m JOIN ({CURRENT_SQL}) c ON m.id = c.id
LEFT JOIN d ON m.bgid = d.bgid
LEFT JOIN community_areas a ON c.community_area = a.area_numbe
WHERE m.bgid IS NOT NULL AND d.total_population IS NOT NULL
"""

INCIDENT_AREA_DEMOGRAPHICS_SQL = f"""
WITH e AS ({INCIDENT_ENRICHMENT_SQL}),
d AS (SELECT state || county || tract || block_group AS bgid, * FROM bg_census),
n AS (SELECT community_area AS community, count(DISTINCT id) AS incidents, count(DISTINCT bgid) AS block_groups
      FROM e WHERE community_area IS NOT NULL GROUP BY community_area),
s AS (SELECT community, {", ".join(f"CAST(sum({c}) FILTER (WHERE {c} >= 0) AS DOUBLE) AS {c}" for c in AREA_SUMS)}
      FROM (SELECT DISTINCT community_area AS community, bgid FROM e) JOIN d USING (bgid) GROUP BY community)
SELECT * FROM n JOIN s USING (community)
"""

ENRICHMENT_DROPS_SQL = f"""
WITH c AS ({CURRENT_SQL}), m AS ({MATCHES_SQL}),
d AS (SELECT state || county || tract || block_group AS bgid FROM bg_census WHERE total_population IS NOT NULL),
s AS (SELECT m.id, bool_or(m.bgid IS NOT NULL) AS in_bg, bool_or(d.bgid IS NOT NULL) AS demo
      FROM m LEFT JOIN d ON m.bgid = d.bgid GROUP BY m.id)
SELECT id, date, primary_type, reason FROM (
  SELECT c.id, c.date, c.primary_type,
    CASE WHEN c.location IS NULL OR len(c.location.coordinates) < 2 OR c.location.coordinates[1] IS NULL
              OR c.location.coordinates[2] IS NULL THEN 'no_location'
         WHEN NOT s.in_bg THEN 'no_block_group' WHEN NOT s.demo THEN 'no_demographics' END AS reason
  FROM c LEFT JOIN s ON c.id = s.id) WHERE reason IS NOT NULL
"""

BLOCK_GROUP_RATES_SQL = f"""
WITH m AS ({MATCHES_SQL}), c AS ({CURRENT_SQL}),
n AS (SELECT m.bgid, year(c.date) AS year, count(*) AS incidents FROM m JOIN c ON m.id = c.id
      WHERE m.bgid IS NOT NULL GROUP BY ALL),
s AS (SELECT statefp || countyfp || tractce || blkgrpce AS bgid, unnest([2017, 2018]) AS year FROM block_groups),
p AS (SELECT state || county || tract || block_group AS bgid,
             CASE WHEN total_population >= 0 THEN total_population END AS total_population FROM bg_census)
SELECT s.bgid, CAST(s.year AS INTEGER) AS year, coalesce(n.incidents, 0) AS incidents, p.total_population,
       CASE WHEN p.total_population <> 0 THEN 1000.0 * coalesce(n.incidents, 0) / p.total_population END AS rate_per_1000
FROM s LEFT JOIN n ON s.bgid = n.bgid AND s.year = n.year LEFT JOIN p ON s.bgid = p.bgid
"""

BLOCK_GROUP_TYPE_DISTRIBUTION_SQL = f"""
WITH m AS ({MATCHES_SQL}), c AS ({CURRENT_SQL}),
n AS (SELECT m.bgid, c.primary_type, count(*) AS incidents FROM m JOIN c ON m.id = c.id
      WHERE m.bgid IS NOT NULL GROUP BY ALL)
SELECT bgid, primary_type, incidents,
       round_even(100.0 * incidents / sum(incidents) OVER (PARTITION BY bgid), 2) AS pct FROM n
"""

DEMOGRAPHIC_MEDIAN_PROFILE_SQL = f"""
WITH e AS ({INCIDENT_ENRICHMENT_SQL}),
l AS (SELECT primary_type, year(date) AS year, demographic, value
      FROM e UNPIVOT INCLUDE NULLS (value FOR demographic IN ({", ".join(DEMOGRAPHICS)})))
SELECT primary_type, year, demographic, quantile_cont(value, 0.5) AS median FROM l GROUP BY ALL
"""

INCIDENT_INGEST_SQL = f"""
WITH r AS (SELECT * FROM incidents
           WHERE date BETWEEN TIMESTAMP '2017-01-01 00:00:00' AND TIMESTAMP '2018-12-31 23:59:59'),
c AS (SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) AS _rn FROM r) WHERE _rn = 1)
SELECT c.id, c.case_number, c.date, c.year, c.primary_type, c.description, c.location_description, c.arrest,
       c.domestic, c.district, c.ward, c.community_area, coalesce(a.community, c.community_area) AS community,
       c.block, c.updated_on,
       CASE WHEN len(c.location.coordinates) >= 2 THEN c.location.coordinates[1] END AS x,
       CASE WHEN len(c.location.coordinates) >= 2 THEN c.location.coordinates[2] END AS y
FROM c LEFT JOIN community_areas a ON c.community_area = a.area_numbe
"""

INCIDENT_HISTORY_SQL = """
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, updated_on AS valid_from,
       lead(updated_on) OVER w AS valid_to, date, primary_type, description, arrest, community_area
FROM (SELECT DISTINCT ON (id, updated_on) * FROM incidents)
WINDOW w AS (PARTITION BY id ORDER BY updated_on)
"""
