"""County census estimates: demographic shares, wide and long county tables,
panel changes, map classes, correlations and a repeatable spot-check sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions.columns import null_if_negative, sum_present
from civicflow.operators.joins import checked_broadcast
from civicflow.operators.ordered import top_n_per_group
from civicflow.operators.profile import correlation_matrix
from civicflow.sources.tables import read_table

CENSUS_YEARS = (2010, 2012, 2016)
MAP_QUANTILES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
# Census codes (lower case) of the groups the shares are taken within.
MALE_TOTAL, FEMALE_TOTAL = "b01001_002e", "b01001_026e"
AGE_BANDS = 23          # band b pairs male code 002+b with female code 026+b
RACE_CODES = [f"b02001_{i:03d}e" for i in range(2, 9)]
RACE_NAMES = ("white", "black", "native", "asian", "pacific", "other", "two_or_more")
INCOME_CODES = [f"b19001_{i:03d}e" for i in range(2, 18)]
MEDIAN_AGE, MEDIAN_INCOME, HISPANIC, RACE_TOTAL = "b01002_001e", "b19013_001e", "b01001i_001e", "b02001_001e"
PANEL_MEASURES = ("median_age", *RACE_NAMES, "hispanic", "median_income", "male", "female", "total_popn")


def with_fips(census: DataFrame) -> DataFrame:
    return census.withColumn("fips", F.concat("state", "county"))


def _share_groups() -> dict[str, list[str]]:
    """Band count expressions (SQL) of each group."""
    return {
        "age": [f"b01001_{2 + b:03d}e + b01001_{26 + b:03d}e" for b in range(1, AGE_BANDS + 1)],
        "race": list(RACE_CODES),
        "income": list(INCOME_CODES),
        "sex": [MALE_TOTAL, FEMALE_TOTAL],
    }


def demographic_shares(census: DataFrame) -> DataFrame:
    """Long table of band counts and their percentage within each group.

    Totals are computed inside each wide row before the unpivot, so there is no
    aggregation and no shuffle: a pure per-row projection (written as SQL
    expressions, so the whole projection is built in one call).
    """
    staged, rows = ["concat(state, county) AS fips", "year"], []
    for grp, counts in _share_groups().items():
        names = [f"_{grp}_{band}" for band in range(1, len(counts) + 1)]
        staged += [f"CAST({c} AS DOUBLE) AS {n}" for c, n in zip(counts, names)]
        staged.append(" + ".join(f"coalesce(CAST({c} AS DOUBLE), 0D)" for c in counts) + f" AS _{grp}_total")
        total = f"_{grp}_total"
        for band, n in enumerate(names, start=1):
            rows.append(f"named_struct('grp', '{grp}', 'band', {band}, 'count', {n}, 'total', {total}, "
                        f"'share', CASE WHEN {n} IS NOT NULL AND {total} <> 0 THEN 100D * {n} / {total} END)")
    return census.selectExpr(*staged).selectExpr("fips", "year", f"inline(array({', '.join(rows)}))")


def _year_measures(y: int) -> dict[str, Column]:
    """Measures of one census year, evaluated on that year's rows."""
    race_total = sum_present([F.col(c) for c in RACE_CODES])

    def pct(code: str) -> Column:
        return F.when(race_total != 0, F.lit(100.0) * F.col(code) / race_total)

    sex_total = F.col(MALE_TOTAL) + F.col(FEMALE_TOTAL)
    out = {"median_age": F.col(MEDIAN_AGE)}
    for name, code in zip(RACE_NAMES, RACE_CODES):
        out[name] = pct(code)
    out["hispanic"] = pct(HISPANIC)
    out["median_income"] = F.col(MEDIAN_INCOME)
    out["male"] = F.when(sex_total != 0, F.lit(100.0) * F.col(MALE_TOTAL) / sex_total)
    out["female"] = F.when(sex_total != 0, F.lit(100.0) * F.col(FEMALE_TOTAL) / sex_total)
    out["total_popn"] = race_total
    return out


def demographics_by_year(census: DataFrame, years=CENSUS_YEARS) -> DataFrame:
    """One wide row per county present in every year, ``<measure>_<year>`` columns.

    A single grouped pass: each year's values are conditional aggregates over
    the county's rows (one row per county and year), so the three years need one
    shuffle, not three scans and two joins.
    """
    measures = _year_measures(0)
    aggs = []
    for y in years:
        this_year = F.col("year") == y
        aggs.append(F.count_if(this_year).alias(f"_n{y}"))
        aggs += [F.max(F.when(this_year, expr)).alias(f"{m}_{y}") for m, expr in measures.items()]
    aggs.append(F.max(F.when(F.col("year") == years[-1], F.col("name"))).alias("name"))
    wide = with_fips(census).groupBy("fips").agg(*aggs)
    wide = wide.filter(" AND ".join(f"_n{y} > 0" for y in years))
    return wide.select("fips", "name", *[f"{m}_{y}" for y in years for m in measures])


def demographics_panel(wide: DataFrame, years=CENSUS_YEARS, alias: dict[int, int] | None = None) -> DataFrame:
    """Reshape the wide table to one row per county and year (year suffixes
    stripped); ``alias`` reports a year under another label."""
    alias = alias or {}
    rows = [F.struct(F.lit(alias.get(y, y)).alias("year"),
                     *[F.col(f"{m}_{y}").cast("double").alias(m) for m in PANEL_MEASURES]) for y in years]
    return wide.select("fips", "name", F.inline(F.array(*rows))).select(
        "fips", "year", "name", *PANEL_MEASURES)


def panel_changes(df: DataFrame, entity: str, period: str, measures: list[str]) -> DataFrame:
    """Fractional change and difference per entity along ``period``.

    change = (value, or the last earlier value when NULL) / (last earlier
    non-NULL value) - 1, NULL without an earlier value or when it is 0; a change
    of exactly -1 is then treated as a sentinel and becomes NULL.  diff is the
    plain difference to the previous row.  The window is partitioned by entity,
    so each county's few rows sort in their own group.
    """
    w = Window.partitionBy(entity).orderBy(period)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    out = df
    for m in measures:
        prev_known = F.last(F.col(m), ignorenulls=True).over(before)
        current = F.coalesce(F.col(m), prev_known)
        change = F.when(prev_known.isNotNull() & (prev_known != 0), current / prev_known - F.lit(1.0))
        change = F.when(change != -1.0, change)
        out = out.withColumn(f"{m}_change", change).withColumn(f"{m}_diff", F.col(m) - F.lag(m).over(w))
    return out


def census_panel_change(census: DataFrame) -> DataFrame:
    base = with_fips(census).select(
        "fips", "year", null_if_negative(MEDIAN_INCOME).alias("income"), F.col(RACE_TOTAL).alias("population"))
    out = panel_changes(base, "fips", "year", ["income", "population"])
    return out.select("fips", "year", "income", "income_change", "income_diff",
                      "population", "population_change", "population_diff")


def quantile_thresholds(census: DataFrame, quantiles=MAP_QUANTILES) -> DataFrame:
    """Interpolated quantiles of county median income per year (exact, like a
    sorted-array interpolation)."""
    values = census.select("year", null_if_negative(MEDIAN_INCOME).alias("v")).filter(F.col("v").isNotNull())
    qs = F.array(*[F.lit(q) for q in quantiles])
    per_year = values.groupBy("year").agg(F.percentile("v", qs).alias("t"))
    return per_year.select("year", F.inline(F.arrays_zip(qs.alias("q"), F.col("t").alias("threshold"))))


def choropleth_classes(census: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Map class per county and year: how many of the year's thresholds are at
    most the value.  Thresholds are a (years x 6) table, broadcast after a size
    check."""
    per_year = thresholds.groupBy("year").agg(F.collect_list("threshold").alias("_t"))
    rows = with_fips(census).select("fips", "year", null_if_negative(MEDIAN_INCOME).alias("value"))
    joined = rows.join(checked_broadcast(per_year), "year", "left")
    cls = F.when(F.col("value").isNotNull(),
                 F.size(F.filter(F.coalesce(F.col("_t"), F.array().cast("array<double>")),
                                 lambda t: t <= F.col("value"))))
    return joined.select("fips", "year", "value", cls.cast("int").alias("class"))


def county_correlations(census: DataFrame, year: int = 2016) -> DataFrame:
    rows = census.filter(F.col("year") == year).select(
        F.col(MEDIAN_AGE).alias("median_age"), null_if_negative(MEDIAN_INCOME).alias("median_income"),
        F.col(RACE_TOTAL).alias("population"), F.col(HISPANIC).alias("hispanic"))
    return correlation_matrix(rows, ["median_age", "median_income", "population", "hispanic"])


def spot_check(census: DataFrame, n: int = 10, seed: int = 7) -> DataFrame:
    """A repeatable sample of ``n`` rows per year.

    Rows are ranked by a seeded hash of their key, which is uniform and does
    not depend on partitioning; the per-year limit is applied in each task
    before the shuffle.
    """
    rank_key = F.xxhash64(F.lit(seed), "state", "county", "year")
    picked = top_n_per_group(census.withColumn("_h", rank_key), ["year"],
                             [F.col("_h"), F.col("state"), F.col("county")], n, "_r")
    return picked.select("year", "state", "county", "name", MALE_TOTAL, MEDIAN_AGE, MEDIAN_INCOME)


def _census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "county_census")


def demographic_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census band counts as percentages within the age, race, income and sex groups."""
    return demographic_shares(_census(spark, data_dir))


def demographics_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per county present in every census year, with demographic shares and medians."""
    return demographics_by_year(_census(spark, data_dir))


def demographics_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide demographics reshaped to one row per county and census year."""
    return demographics_panel(demographics_by_year(_census(spark, data_dir)))


def census_panel_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year fractional change and difference of county income and population."""
    return census_panel_change(_census(spark, data_dir))


def county_quantile_thresholds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-class thresholds: interpolated quantiles of county median income per year."""
    return quantile_thresholds(_census(spark, data_dir))


def county_choropleth_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map class of each county and year from its year's income thresholds."""
    census = _census(spark, data_dir)
    return choropleth_classes(census, quantile_thresholds(census))


def county_correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlations among 2016 county demographics for a heat map."""
    return county_correlations(_census(spark, data_dir))


def census_spot_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of ten county census rows per year for manual checks."""
    return spot_check(_census(spark, data_dir))


# Reference SQL (DuckDB, one view per input table).

def _sum_present_sql(cols: list[str]) -> str:
    return " + ".join(f"coalesce({c}, 0)" for c in cols)


def _shares_sql() -> str:
    groups = {
        "age": [f"(b01001_{2 + b:03d}e + b01001_{26 + b:03d}e)" for b in range(1, AGE_BANDS + 1)],
        "race": RACE_CODES, "income": INCOME_CODES, "sex": [MALE_TOTAL, FEMALE_TOTAL],
    }
    parts = []
    for grp, counts in groups.items():
        total = _sum_present_sql(counts)
        for band, count in enumerate(counts, start=1):
            parts.append(
                f"SELECT state || county AS fips, year, '{grp}' AS grp, {band} AS band, "
                f"CAST({count} AS DOUBLE) AS count, CAST({total} AS DOUBLE) AS total, "
                f"CASE WHEN {count} IS NOT NULL AND ({total}) <> 0 THEN 100.0 * {count} / ({total}) END AS share "
                f"FROM county_census")
    return " UNION ALL ".join(parts)


DEMOGRAPHIC_SHARES_SQL = _shares_sql()


def _by_year_sql() -> str:
    cols = []
    for y in CENSUS_YEARS:
        t = f"y{y}"
        rt = " + ".join(f"coalesce({t}.{c}, 0)" for c in RACE_CODES)

        def pct(c: str, rt: str = rt) -> str:
            return f"CASE WHEN ({rt}) <> 0 THEN 100.0 * {c} / ({rt}) END"

        sex = f"({t}.{MALE_TOTAL} + {t}.{FEMALE_TOTAL})"
        cols.append(f"{t}.{MEDIAN_AGE} AS median_age_{y}")
        cols += [f"{pct(f'{t}.{c}')} AS {n}_{y}" for n, c in zip(RACE_NAMES, RACE_CODES)]
        cols.append(f"{pct(f'{t}.{HISPANIC}')} AS hispanic_{y}")
        cols.append(f"{t}.{MEDIAN_INCOME} AS median_income_{y}")
        cols.append(f"CASE WHEN {sex} <> 0 THEN 100.0 * {t}.{MALE_TOTAL} / {sex} END AS male_{y}")
        cols.append(f"CASE WHEN {sex} <> 0 THEN 100.0 * {t}.{FEMALE_TOTAL} / {sex} END AS female_{y}")
        cols.append(f"CAST({rt} AS DOUBLE) AS total_popn_{y}")
    return (f"SELECT y2016.state || y2016.county AS fips, y2016.name, {', '.join(cols)} "
            "FROM county_census y2010 JOIN county_census y2012 ON y2010.state = y2012.state "
            "AND y2010.county = y2012.county AND y2012.year = 2012 "
            "JOIN county_census y2016 ON y2010.state = y2016.state AND y2010.county = y2016.county "
            "AND y2016.year = 2016 WHERE y2010.year = 2010")


DEMOGRAPHICS_BY_YEAR_SQL = _by_year_sql()

DEMOGRAPHICS_PANEL_SQL = f"WITH w AS ({DEMOGRAPHICS_BY_YEAR_SQL}) " + " UNION ALL ".join(
    f"SELECT fips, {y} AS year, name, " + ", ".join(f"CAST({m}_{y} AS DOUBLE) AS {m}" for m in PANEL_MEASURES)
    + " FROM w" for y in CENSUS_YEARS)

CENSUS_PANEL_CHANGE_SQL = """
WITH b AS (
  SELECT state || county AS fips, year, CASE WHEN b19013_001e >= 0 THEN b19013_001e END AS income,
         b02001_001e AS population FROM county_census
), w AS (
  SELECT *,
    last_value(income IGNORE NULLS) OVER (PARTITION BY fips ORDER BY year
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pi,
    lag(income) OVER (PARTITION BY fips ORDER BY year) AS li,
    last_value(population IGNORE NULLS) OVER (PARTITION BY fips ORDER BY year
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pp,
    lag(population) OVER (PARTITION BY fips ORDER BY year) AS lp
  FROM b
), c AS (
  SELECT *, CASE WHEN pi IS NOT NULL AND pi <> 0 THEN coalesce(income, pi) / pi - 1 END AS ic,
            CASE WHEN pp IS NOT NULL AND pp <> 0 THEN coalesce(population, pp) / pp - 1 END AS pc
  FROM w
)
SELECT fips, year, income, CASE WHEN ic <> -1 THEN ic END AS income_change, income - li AS income_diff,
       population, CASE WHEN pc <> -1 THEN pc END AS population_change, population - lp AS population_diff
FROM c
"""

COUNTY_QUANTILE_THRESHOLDS_SQL = """
SELECT year, unnest([0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q,
       unnest(quantile_cont(b19013_001e, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0])) AS threshold
FROM county_census WHERE b19013_001e >= 0 GROUP BY year
"""

COUNTY_CHOROPLETH_CLASSES_SQL = f"""
WITH t AS ({COUNTY_QUANTILE_THRESHOLDS_SQL}),
r AS (SELECT state || county AS fips, year, CASE WHEN b19013_001e >= 0 THEN b19013_001e END AS value
      FROM county_census)
SELECT r.fips, r.year, r.value,
  CASE WHEN r.value IS NOT NULL THEN CAST((SELECT count(*) FROM t WHERE t.year = r.year AND t.threshold <= r.value)
       AS INTEGER) END AS class
FROM r
"""

COUNTY_CORRELATION_MATRIX_SQL = """
WITH r AS (SELECT b01002_001e AS median_age, CASE WHEN b19013_001e >= 0 THEN b19013_001e END AS median_income,
                  b02001_001e AS population, b01001i_001e AS hispanic FROM county_census WHERE year = 2016),
l AS (SELECT * FROM r UNPIVOT INCLUDE NULLS (va FOR col_a IN (median_age, median_income, population, hispanic))),
p AS (
  SELECT a.col_a, b.col_b, a.va, b.vb FROM
    (SELECT row_number() OVER () AS rid, * FROM r) x,
    LATERAL (SELECT * FROM (VALUES ('median_age', x.median_age), ('median_income', x.median_income),
                                   ('population', x.population), ('hispanic', x.hispanic)) v(col_a, va)) a,
    LATERAL (SELECT * FROM (VALUES ('median_age', x.median_age), ('median_income', x.median_income),
                                   ('population', x.population), ('hispanic', x.hispanic)) v(col_b, vb)) b
)
SELECT col_a, col_b,
  CASE WHEN regr_count(vb, va) >= 2 AND var_pop(va) FILTER (WHERE vb IS NOT NULL) > 0
            AND var_pop(vb) FILTER (WHERE va IS NOT NULL) > 0
       THEN CASE WHEN col_a = col_b THEN 1.0 ELSE corr(vb, va) END ELSE 0.0 END AS corr
FROM p GROUP BY col_a, col_b
"""
