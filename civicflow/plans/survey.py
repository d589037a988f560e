"""Election-administration survey: harmonise three yearly files, validate and
parse their text values, roll jurisdictions up to counties, and derive changes,
ratios and regional summaries.

The three years are stacked into one long table and every per-year result is
a conditional aggregate over it, so each step is a single shuffle on the
county key instead of one aggregation and join per year.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.columns import blank_to_null, cap_upper, is_blank, pad_key, parse_numeric, safe_ratio
from civicflow.functions.columns import NUMERIC_TEXT
from civicflow.operators.joins import lookup_join
from civicflow.plans.regions import REGION_HIERARCHY_SQL, region_hierarchy
from civicflow.session import output_dir
from civicflow.sources.tables import read_table

YEARS = (2008, 2012, 2016)
MEASURES = (
    "registered_voters", "absentee_sent", "absentee_counted", "polling_locations",
    "poll_workers", "provisional_sent", "provisional_counted", "num_voters",
)
# Source column of each canonical survey field, per survey year.
SOURCE_NAMES = {
    2008: {"key": "fips_code", "jurisdiction": "jurisname", "state": "state_",
           "registered_voters": "a1", "absentee_sent": "c1a", "absentee_counted": "c1b",
           "polling_locations": "d2a", "poll_workers": "d3", "provisional_sent": "e1",
           "provisional_counted": "e2a", "num_voters": "f1a"},
    2012: {"key": "fipscode", "jurisdiction": "jurisdiction", "state": "state",
           "registered_voters": "qa1a", "absentee_sent": "qc1a", "absentee_counted": "qc1b",
           "polling_locations": "qd2a", "poll_workers": "qd3a", "provisional_sent": "qe1a",
           "provisional_counted": "qe1b", "num_voters": "qf1a"},
    2016: {"key": "fipscode", "jurisdiction": "jurisdictionname", "state": "state",
           "registered_voters": "a1a", "absentee_sent": "c1a", "absentee_counted": "c1b",
           "polling_locations": "d2a", "poll_workers": "d3a", "provisional_sent": "e1a",
           "provisional_counted": "e1b", "num_voters": "f1a"},
}
CHANGE_MEASURES = ("polling_locations", "poll_workers", "num_voters")
PERIODS = (("2008_2012", 2008, 2012), ("2012_2016", 2012, 2016), ("2008_2016", 2008, 2016))
EXCLUDED_STATE = "WI"
COUNTY_ONLY_STATE = "VA"


def harmonize(df: DataFrame, year: int) -> DataFrame:
    """Rename one year's survey columns to canonical names and tag the year."""
    names = SOURCE_NAMES[year]
    return df.select(F.lit(year).alias("year"), *[F.col(src).alias(dst) for dst, src in names.items()])


def stacked_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the three survey files under canonical names, as raw text."""
    parts = [harmonize(read_table(spark, data_dir, f"survey_{y}"), y) for y in YEARS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_failures(stacked: DataFrame) -> DataFrame:
    """Per year and measure: values, blanks, unparsable texts and negative sentinels.

    One grouped pass over the raw rows; the 8-measure unpivot happens on the
    small aggregated result.
    """
    aggs = []
    for m in MEASURES:
        trimmed = F.trim(F.col(m))
        blank = is_blank(m)
        parsable = ~blank & trimmed.rlike(NUMERIC_TEXT)
        aggs += [
            F.count_if(blank).alias(f"{m}__blank"),
            F.count_if(~blank & ~trimmed.rlike(NUMERIC_TEXT)).alias(f"{m}__unparsable"),
            F.count_if(parsable & (trimmed.try_cast("double") < 0)).alias(f"{m}__sentinel"),
        ]
    per_year = stacked.groupBy("year").agg(F.count(F.lit(1)).alias("values"), *aggs)
    stack = F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}__blank").alias("blank"),
                 F.col(f"{m}__unparsable").alias("unparsable"), F.col(f"{m}__sentinel").alias("sentinel"))
        for m in MEASURES]))
    return per_year.select("year", "values", stack).select(
        "year", "measure", "values", "blank", "unparsable", "sentinel")


def cleaned_jurisdictions(stacked: DataFrame) -> DataFrame:
    """Parsed measures, padded keys and the state exclusions, one row per input row."""
    jurisdiction = blank_to_null("jurisdiction")
    state = blank_to_null("state")
    keep = ~state.eqNullSafe(EXCLUDED_STATE) & ~(
        state.eqNullSafe(COUNTY_ONLY_STATE) & ~F.coalesce(jurisdiction.contains("COUNTY"), F.lit(False)))
    key = pad_key(blank_to_null("key"), 9)
    return stacked.filter(keep).select(
        "year", F.substring(key, 1, 5).alias("fips"),
        *[parse_numeric(m).alias(m) for m in MEASURES])


def rollup(cleaned: DataFrame, mask_negative: bool = True, mask_first: bool = False) -> DataFrame:
    """County sums per year, side by side; only counties present in every year.

    Sums skip NULLs (0 when a county has none).  Negative sums (sentinels) become
    0 after summing, so a sentinel in one jurisdiction zeroes its county;
    ``mask_first`` drops negative jurisdiction values before summing instead.
    """
    if mask_first:
        cleaned = cleaned.select(*[F.when(F.col(m) >= 0, F.col(m)).alias(m) if m in MEASURES else F.col(m)
                                   for m in cleaned.columns])
    aggs = []
    for y in YEARS:
        aggs.append(F.count_if(F.col("year") == y).alias(f"_rows_{y}"))
        for m in MEASURES:
            aggs.append(F.coalesce(F.sum(F.when(F.col("year") == y, F.col(m))), F.lit(0.0)).alias(f"{m}_{y}"))
    wide = cleaned.filter(F.col("fips").isNotNull()).groupBy("fips").agg(*aggs)
    wide = wide.filter(" AND ".join(f"_rows_{y} > 0" for y in YEARS))
    value_cols = [f"{m}_{y}" for y in YEARS for m in MEASURES]
    out = [F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c)).alias(c) if mask_negative else F.col(c)
           for c in value_cols]
    return wide.select("fips", *out)


def survey_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup(cleaned_jurisdictions(stacked_survey(spark, data_dir)))


def survey_change(rolled: DataFrame, measures=CHANGE_MEASURES, capped=("polling_locations",),
                  cap: float = 150.0) -> DataFrame:
    """Per county, measure and period pair: guarded difference and percentage change.

    diff = b - a when both are positive, else 0; pct = 100 diff / a when a is
    positive, else 0; increases of the ``capped`` measures are capped at ``cap``.
    """
    rows = []
    for m in measures:
        for label, y0, y1 in PERIODS:
            a, b = F.col(f"{m}_{y0}"), F.col(f"{m}_{y1}")
            diff = F.when((a > 0) & (b > 0), b - a).otherwise(F.lit(0.0))
            pct = F.when(a > 0, F.lit(100.0) * diff / a).otherwise(F.lit(0.0))
            if m in capped:
                pct = cap_upper(pct, cap)
            rows.append(F.struct(F.lit(m).alias("measure"), F.lit(label).alias("period"),
                                 a.cast("double").alias("a"), b.cast("double").alias("b"),
                                 diff.alias("diff"), pct.alias("pct")))
    return rolled.select("fips", F.inline(F.array(*rows)))


def survey_ratios(rolled: DataFrame) -> DataFrame:
    """Five administrative ratios per county and year; 0 where the denominator is 0."""
    rows = []
    for y in YEARS:
        def c(m: str, y: int = y):
            return F.col(f"{m}_{y}")
        rows.append(F.struct(
            F.lit(y).alias("year"),
            safe_ratio(c("absentee_counted"), c("absentee_sent"), 100.0).alias("absentee_percent"),
            safe_ratio(c("provisional_counted"), c("provisional_sent"), 100.0).alias("provisional_percent"),
            safe_ratio(c("provisional_sent"), c("num_voters"), 100.0).alias("provisional_per_voters"),
            safe_ratio(c("num_voters"), c("polling_locations")).alias("voters_per_location"),
            safe_ratio(c("poll_workers"), c("polling_locations")).alias("workers_per_location"),
        ))
    return rolled.select("fips", F.inline(F.array(*rows)))


def with_region(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Attach the region name through the first two characters of fips."""
    dim = regions.select(F.col("state_fips").alias("_sf"), "region")
    return lookup_join(df.withColumn("_sf", F.substring("fips", 1, 2)), dim, "_sf", "left").drop("_sf")


def region_change_summary(change: DataFrame, regions: DataFrame) -> DataFrame:
    """Polling-location change per region and period: county count, summed
    difference and mean capped percentage."""
    pl = with_region(change.filter(F.col("measure") == "polling_locations"), regions)
    return pl.groupBy("region", "period").agg(
        F.count(F.lit(1)).alias("counties"), F.sum("diff").alias("diff_sum"), F.avg("pct").alias("pct_mean"))


def region_density_trend(rolled: DataFrame, regions: DataFrame) -> DataFrame:
    """Mean polling-location density (per 1,000 registered voters) per region
    and year, and its natural log for a trend chart."""
    rows = [F.struct(F.lit(y).alias("year"),
                     safe_ratio(F.col(f"polling_locations_{y}"), F.col(f"registered_voters_{y}"), 1000.0)
                     .alias("density")) for y in YEARS]
    long = with_region(rolled.select("fips", F.inline(F.array(*rows))), regions)
    agg = long.groupBy("region", "year").agg(F.avg("density").alias("mean_density"))
    return agg.withColumn("log_mean", F.when(F.col("mean_density") > 0, F.ln("mean_density")))


def complete_counties(census: DataFrame, rolled: DataFrame,
                      measures=("registered_voters", "polling_locations", "num_voters")) -> DataFrame:
    """Survey measures for every county of the census list, 0 where the survey
    has none, so no county drops out of later joins."""
    entities = census.select(F.concat("state", "county").alias("fips")).distinct()
    cols = [f"{m}_{y}" for y in YEARS for m in measures]
    joined = entities.join(rolled.select("fips", *cols), "fips", "left")
    return joined.select("fips", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols])


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Jobs over a folder of input tables.

def survey_rollup_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and roll up the survey files, write the county table together with
    the per-year parse-failure report, and return the written county table."""
    # Every run has a folder of its own, so results of earlier runs stay readable.
    root = out_dir or output_dir(spark, "survey_rollup", fresh=True)
    stacked = stacked_survey(spark, data_dir)
    parse_failures(stacked).write.parquet(f"{root}/parse_failures")
    return write_table(rollup(cleaned_jurisdictions(stacked)), f"{root}/county_survey")


def survey_parse_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey year and measure: how many values are blank, not a number, or a negative sentinel."""
    return parse_failures(stacked_survey(spark, data_dir))


def survey_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded change and percentage change of polling locations, poll workers and voters between election years."""
    return survey_change(survey_rollup(spark, data_dir))


def survey_ratios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five administrative ratios per county and election year (0 where the denominator is 0)."""
    return survey_ratios(survey_rollup(spark, data_dir))


def region_change_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polling-location change between election years, summed and averaged by region."""
    regions = region_hierarchy(read_table(spark, data_dir, "region_outline"))
    change = survey_change(survey_rollup(spark, data_dir), measures=("polling_locations",))
    return region_change_summary(change, regions)


def region_density_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean polling-location density per region and year, with its natural log for a trend line."""
    regions = region_hierarchy(read_table(spark, data_dir, "region_outline"))
    return region_density_trend(survey_rollup(spark, data_dir), regions)


def complete_counties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey measures for every census county, zero-filled where the survey has none."""
    return complete_counties(read_table(spark, data_dir, "county_census"), survey_rollup(spark, data_dir))


# Reference SQL (DuckDB, one view per input table) stating what the survey
# queries return; the test suite compares the Spark jobs with it.

def _stacked_sql() -> str:
    parts = []
    for y in YEARS:
        names = SOURCE_NAMES[y]
        cols = ", ".join(f"{names[c]} AS {c}" for c in ["key", "jurisdiction", "state", *MEASURES])
        parts.append(f"SELECT {y} AS year, {cols} FROM survey_{y}")
    return " UNION ALL ".join(parts)


def _num_sql(m: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({m}), '[+-]?[0-9]+(\\.[0-9]*)?') "
            f"THEN TRY_CAST(trim({m}) AS DOUBLE) END")


CLEANED_JURISDICTIONS_SQL = f"""
SELECT year, substr(CASE WHEN length(key) = 9 THEN '0' || key ELSE key END, 1, 5) AS fips,
       {", ".join(f"{_num_sql(m)} AS {m}" for m in MEASURES)}
FROM ({_stacked_sql()})
WHERE state IS DISTINCT FROM 'WI'
  AND NOT (state IS NOT DISTINCT FROM 'VA' AND coalesce(jurisdiction, '') NOT LIKE '%COUNTY%')
"""

SURVEY_ROLLUP_SQL = f"""
WITH c AS ({CLEANED_JURISDICTIONS_SQL}),
g AS (
  SELECT year, fips, {", ".join(f"coalesce(sum({m}), 0) AS {m}" for m in MEASURES)}
  FROM c GROUP BY year, fips
)
SELECT y2008.fips,
  {", ".join(f"CASE WHEN y{y}.{m} < 0 THEN 0.0 ELSE y{y}.{m} END AS {m}_{y}" for y in YEARS for m in MEASURES)}
FROM g y2008 JOIN g y2012 ON y2008.fips = y2012.fips AND y2012.year = 2012
JOIN g y2016 ON y2008.fips = y2016.fips AND y2016.year = 2016
WHERE y2008.year = 2008
"""

SURVEY_PARSE_FAILURES_SQL = f"""
WITH s AS ({_stacked_sql()}),
s2 AS (SELECT year, {", ".join(MEASURES)} FROM s),
u AS (SELECT * FROM s2 UNPIVOT INCLUDE NULLS (v FOR measure IN ({", ".join(MEASURES)})))
SELECT year, measure, count(*) AS "values",
  count(*) FILTER (WHERE v IS NULL OR regexp_full_match(v, '\\s*')) AS blank,
  count(*) FILTER (WHERE NOT (v IS NULL OR regexp_full_match(v, '\\s*'))
                     AND NOT regexp_full_match(trim(v), '[+-]?[0-9]+(\\.[0-9]*)?')) AS unparsable,
  count(*) FILTER (WHERE NOT (v IS NULL OR regexp_full_match(v, '\\s*'))
                     AND regexp_full_match(trim(v), '[+-]?[0-9]+(\\.[0-9]*)?')
                     AND TRY_CAST(trim(v) AS DOUBLE) < 0) AS sentinel
FROM u GROUP BY year, measure
"""


def _change_sql() -> str:
    parts = []
    for m in CHANGE_MEASURES:
        for label, y0, y1 in PERIODS:
            a, b = f"{m}_{y0}", f"{m}_{y1}"
            diff = f"CASE WHEN {a} > 0 AND {b} > 0 THEN {b} - {a} ELSE 0.0 END"
            pct = f"CASE WHEN {a} > 0 THEN 100.0 * ({diff}) / {a} ELSE 0.0 END"
            if m == "polling_locations":
                pct = f"CASE WHEN ({pct}) > 150 THEN 150.0 ELSE ({pct}) END"
            parts.append(f"SELECT fips, '{m}' AS measure, '{label}' AS period, {a} AS a, {b} AS b, "
                         f"{diff} AS diff, {pct} AS pct FROM r")
    return " UNION ALL ".join(parts)


SURVEY_CHANGE_SQL = f"WITH r AS ({SURVEY_ROLLUP_SQL}) {_change_sql()}"


def _ratio_sql(num: str, den: str, scale: str) -> str:
    return (f"CASE WHEN {num} IS NULL OR {den} IS NULL THEN NULL WHEN {den} = 0 THEN 0.0 "
            f"ELSE {scale} * {num} / {den} END")


SURVEY_RATIOS_SQL = f"WITH r AS ({SURVEY_ROLLUP_SQL}) " + " UNION ALL ".join(
    f"""SELECT fips, {y} AS year,
      {_ratio_sql(f'absentee_counted_{y}', f'absentee_sent_{y}', '100.0')} AS absentee_percent,
      {_ratio_sql(f'provisional_counted_{y}', f'provisional_sent_{y}', '100.0')} AS provisional_percent,
      {_ratio_sql(f'provisional_sent_{y}', f'num_voters_{y}', '100.0')} AS provisional_per_voters,
      {_ratio_sql(f'num_voters_{y}', f'polling_locations_{y}', '1.0')} AS voters_per_location,
      {_ratio_sql(f'poll_workers_{y}', f'polling_locations_{y}', '1.0')} AS workers_per_location
    FROM r""" for y in YEARS)

REGION_CHANGE_SUMMARY_SQL = f"""
WITH ch AS ({SURVEY_CHANGE_SQL}), h AS ({REGION_HIERARCHY_SQL})
SELECT h.region, ch.period, count(*) AS counties, sum(ch.diff) AS diff_sum, avg(ch.pct) AS pct_mean
FROM ch LEFT JOIN h ON substr(ch.fips, 1, 2) = h.state_fips
WHERE ch.measure = 'polling_locations'
GROUP BY h.region, ch.period
"""

REGION_DENSITY_TREND_SQL = f"""
WITH r AS ({SURVEY_ROLLUP_SQL}), h AS ({REGION_HIERARCHY_SQL}),
d AS ({" UNION ALL ".join(
    f"SELECT fips, {y} AS year, CASE WHEN registered_voters_{y} = 0 THEN 0.0 "
    f"ELSE 1000.0 * polling_locations_{y} / registered_voters_{y} END AS density FROM r" for y in YEARS)}),
a AS (SELECT h.region, d.year, avg(d.density) AS mean_density
      FROM d LEFT JOIN h ON substr(d.fips, 1, 2) = h.state_fips GROUP BY h.region, d.year)
SELECT region, year, mean_density, CASE WHEN mean_density > 0 THEN ln(mean_density) END AS log_mean FROM a
"""

COMPLETE_COUNTIES_SQL = f"""
WITH r AS ({SURVEY_ROLLUP_SQL}),
e AS (SELECT DISTINCT state || county AS fips FROM county_census)
SELECT e.fips, {", ".join(f"coalesce(r.{m}_{y}, 0.0) AS {m}_{y}" for y in YEARS
                           for m in ("registered_voters", "polling_locations", "num_voters"))}
FROM e LEFT JOIN r ON e.fips = r.fips
"""
