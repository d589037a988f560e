"""County panel: the wide county master table, the long county-year panel and
the vote-share and polling-location regressions built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions.columns import null_if_negative, pad_key, sum_present
from civicflow.operators.joins import checked_broadcast
from civicflow.operators.regression import ols, significance_stars
from civicflow.plans import census as C
from civicflow.plans import survey as S
from civicflow.plans import votes as V
from civicflow.plans.regions import region_hierarchy
from civicflow.session import output_dir
from civicflow.sources.tables import read_table

# Election year -> census year whose estimates describe it.
CENSUS_YEAR_FOR = {2008: 2010, 2012: 2012, 2016: 2016}
REGRESSORS = ("black", "hispanic", "income")


def regression_rows(votes: DataFrame, census: DataFrame, years=(2016,)) -> DataFrame:
    """(fips, year, state, y=democrat %, black, hispanic, income) per county row.

    The census side is a bounded county dimension joined by broadcast on the
    integer county key; rows with any missing value or zero race total drop.
    """
    pivot = V.vote_share_pivot(V.vote_shares(votes, years)).select(
        "fips", "year", F.col("democrat").alias("democrat"))
    race_total = sum_present([F.col(c) for c in C.RACE_CODES])
    cen = census.select(
        F.concat("state", "county").try_cast("bigint").alias("_key"), "state",
        F.col("year").alias("_cyear"),
        F.when(race_total != 0, F.lit(100.0) * F.col("b02001_003e") / race_total).alias("black"),
        F.when(race_total != 0, F.lit(100.0) * F.col(C.HISPANIC) / race_total).alias("hispanic"),
        (null_if_negative(C.MEDIAN_INCOME) / F.lit(1000.0)).alias("income"))
    cyear = F.create_map(*[x for y, c in CENSUS_YEAR_FOR.items() for x in (F.lit(y), F.lit(c))])
    rows = pivot.withColumn("_key", F.col("fips").try_cast("bigint")).withColumn("_cyear", cyear[F.col("year")])
    joined = rows.join(checked_broadcast(cen), ["_key", "_cyear"], "inner")
    out = joined.select("fips", "year", "state", "democrat", *REGRESSORS)
    return out.na.drop(subset=["democrat", *REGRESSORS])


def vote_share_ols(votes: DataFrame, census: DataFrame, year: int = 2016) -> DataFrame:
    coefs, _ = ols(regression_rows(votes, census, (year,)), list(REGRESSORS), "democrat")
    return coefs


def regional_ols(votes: DataFrame, census: DataFrame, regions: DataFrame, year: int = 2016) -> DataFrame:
    rows = regression_rows(votes, census, (year,))
    dim = regions.select(F.col("state_fips").alias("state"), "region")
    with_region = rows.join(checked_broadcast(dim), "state", "inner").filter(F.col("region").isNotNull())
    coefs, fits = ols(with_region, list(REGRESSORS), "democrat", ["region"])
    return coefs.join(fits.select("region", "n"), "region").select(
        "region", "term", "n", "estimate", "std_error", "t_value", "p_value", "ci_low", "ci_high")


def _fixed_effect_design(votes: DataFrame, census: DataFrame, regions: DataFrame,
                         years=(2008, 2012, 2016)) -> tuple[DataFrame, list[str]]:
    rows = regression_rows(votes, census, years)
    dim = regions.select(F.col("state_fips").alias("state"), "region")
    rows = rows.join(checked_broadcast(dim), "state", "inner").filter(F.col("region").isNotNull())
    present = rows.agg(F.array_sort(F.collect_set("region")).alias("r"),
                       F.array_sort(F.collect_set("year")).alias("y")).first()
    region_levels = list(present["r"] or [])[1:]
    year_levels = list(present["y"] or [])[1:]
    terms = list(REGRESSORS)
    cols = []
    for lv in region_levels:
        cols.append((F.col("region") == lv).cast("double").alias(f"region_{lv}"))
        terms.append(f"region_{lv}")
    for y in year_levels:
        cols.append((F.col("year") == y).cast("double").alias(f"year_{y}"))
        terms.append(f"year_{y}")
    return rows.select("democrat", *REGRESSORS, *cols), terms


def fixed_effects_ols(votes: DataFrame, census: DataFrame, regions: DataFrame) -> DataFrame:
    design, terms = _fixed_effect_design(votes, census, regions)
    coefs, _ = ols(design, terms, "democrat")
    return coefs.withColumn("stars", significance_stars(F.col("p_value")))


def regression_report(votes: DataFrame, census: DataFrame, regions: DataFrame) -> DataFrame:
    design, terms = _fixed_effect_design(votes, census, regions)
    _, fits = ols(design, terms, "democrat")
    return fits


# Wide master table and long panel.

def county_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per county key with winners driving left joins to the survey
    (sums, changes, ratios), vote percentages, demographics and region.

    ``in_regression_subset`` marks counties whose polling locations changed
    between every two election years (the subset the regressions use); an unknown
    change does not rule a county out."""
    votes = read_table(spark, data_dir, "county_votes")
    census = read_table(spark, data_dir, "county_census")
    regions = region_hierarchy(read_table(spark, data_dir, "region_outline"))
    shares = V.vote_shares(votes)
    winners = V.winner_by_year(V.county_winners(shares)).withColumn("fips", pad_key("fips", 4))
    rolled = S.survey_rollup(spark, data_dir)
    change = S.survey_change(rolled)
    change_wide = change.groupBy("fips").agg(*[
        F.max(F.when((F.col("measure") == m) & (F.col("period") == p), F.col(c))).alias(f"{m}_{c}_{p}")
        for m in S.CHANGE_MEASURES for p, _, _ in S.PERIODS for c in ("diff", "pct")])
    ratios = S.survey_ratios(rolled)
    ratio_cols = ["absentee_percent", "provisional_percent", "provisional_per_voters", "voters_per_location",
                  "workers_per_location"]
    ratios_wide = ratios.groupBy("fips").agg(*[
        F.max(F.when(F.col("year") == y, F.col(c))).alias(f"{c}_{y}") for y in S.YEARS for c in ratio_cols])
    pct = V.vote_pct_wide(V.vote_share_pivot(shares))
    demo = C.demographics_by_year(census)
    region = regions.select(F.col("state_fips").alias("_sf"), "region", "division")
    out = (winners.join(rolled, "fips", "left").join(change_wide, "fips", "left").join(ratios_wide, "fips", "left")
           .join(pct, "fips", "left").join(demo, "fips", "left")
           .withColumn("_sf", F.substring("fips", 1, 2)).join(checked_broadcast(region), "_sf", "left").drop("_sf"))
    changed = F.lit(True)
    for period, _, _ in S.PERIODS:
        changed = changed & ~F.col(f"polling_locations_pct_{period}").eqNullSafe(0.0)
    return out.withColumn("in_regression_subset", changed)


PANEL_ALIAS = {2010: 2008}
PANEL_RATIOS = ("provisional_per_voters", "voters_per_location", "workers_per_location")
PANEL_PARTIES = ("democrat", "independent", "republican")
PANEL_CHANGE_MEASURES = (*S.MEASURES, *PANEL_RATIOS, "median_age", *C.RACE_NAMES, "hispanic", "median_income",
                         "total_popn", *PANEL_PARTIES)


def county_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every census county, one row per county and election year (census 2010
    standing in for 2008), with survey measures (0 where the survey has none),
    demographics, vote shares, winner and region; then fractional changes
    (sentinel -1 masked) and plain differences along the years."""
    census = read_table(spark, data_dir, "county_census")
    votes = read_table(spark, data_dir, "county_votes")
    regions = region_hierarchy(read_table(spark, data_dir, "region_outline"))
    rolled = S.survey_rollup(spark, data_dir)
    measures = S.MEASURES
    entities = census.select(F.concat("state", "county").alias("fips")).distinct()
    complete = entities.join(rolled.select("fips", *[f"{m}_{y}" for y in S.YEARS for m in measures]), "fips", "left")
    survey_long = complete.select("fips", F.inline(F.array(*[
        F.struct(F.lit(y).alias("year"), *[F.coalesce(F.col(f"{m}_{y}"), F.lit(0.0)).alias(m) for m in measures])
        for y in S.YEARS]))).join(S.survey_ratios(rolled).select("fips", "year", *PANEL_RATIOS), ["fips", "year"], "left"
                                  ).fillna(0.0, subset=list(PANEL_RATIOS))
    demo = C.demographics_panel(C.demographics_by_year(census), alias=PANEL_ALIAS).drop("name")
    shares = V.vote_share_pivot(V.vote_shares(votes)).withColumn("fips", pad_key("fips", 4)).groupBy(
        "fips", "year").agg(*[F.avg(p).alias(p) for p in PANEL_PARTIES])
    winners = V.county_winners(V.vote_shares(votes)).withColumn("fips", pad_key("fips", 4)).groupBy(
        "fips", "year").agg(F.min("party").alias("party"))
    region = regions.select(F.col("state_fips").alias("_sf"), "region")
    panel = (survey_long.join(demo, ["fips", "year"], "left").join(shares, ["fips", "year"], "left")
             .join(winners, ["fips", "year"], "left")
             .withColumn("_sf", F.substring("fips", 1, 2)).join(checked_broadcast(region), "_sf", "left").drop("_sf"))
    # Negative incomes are codes for missing values.
    panel = panel.withColumn("median_income", null_if_negative("median_income"))
    return C.panel_changes(panel, "fips", "year", list(PANEL_CHANGE_MEASURES))


def county_panel_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel measure of every census county and election year, with its
    fractional change since the election before.

    A missing value or an income code counts as 0, and a change from or to 0 is unknown.
    """
    census = read_table(spark, data_dir, "county_census")
    rolled = S.survey_rollup(spark, data_dir)
    counties = S.complete_counties(census, rolled).select(
        "fips", F.explode(F.array(*[F.lit(y) for y in S.YEARS])).alias("year"))
    survey = rolled.select("fips", F.inline(F.array(*[
        F.struct(F.lit(y).alias("year"), *[F.col(f"{m}_{y}").alias(m) for m in S.MEASURES]) for y in S.YEARS])))
    ratios = S.survey_ratios(rolled).select("fips", "year", *PANEL_RATIOS)
    people = C.demographics_panel(C.demographics_by_year(census), alias=PANEL_ALIAS).drop("name").withColumn(
        "median_income", null_if_negative("median_income"))
    shares = V.vote_pct_wide(V.vote_share_pivot(V.vote_shares(read_table(spark, data_dir, "county_votes"))))
    parties = shares.groupBy("fips").agg(*[
        F.avg(f"{p}_{y}").alias(f"{p}_{y}") for p in PANEL_PARTIES for y in S.YEARS]).select("fips", F.inline(F.array(*[
            F.struct(F.lit(y).alias("year"), *[F.col(f"{p}_{y}").alias(p) for p in PANEL_PARTIES]) for y in S.YEARS])))
    for part in (survey, ratios, people, parties):
        counties = counties.join(part, ["fips", "year"], "left")
    values = counties.select("fips", "year", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias("value"))
        for m in PANEL_CHANGE_MEASURES])))
    before = F.lag("value").over(Window.partitionBy("fips", "measure").orderBy("year"))
    change = F.when((F.col("value") != 0) & (before != 0), F.col("value") / before - F.lit(1.0))
    return values.withColumn("change", change)


def county_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources have rows for a county in which year, for every county key found in any of them."""
    census = read_table(spark, data_dir, "county_census").select(
        F.lit("census").alias("source"), "year", F.concat("state", "county").alias("fips"))
    votes = V.vote_shares(read_table(spark, data_dir, "county_votes")).select(
        F.lit("votes").alias("source"), "year", pad_key("fips", 4).alias("fips"))
    survey = S.cleaned_jurisdictions(S.stacked_survey(spark, data_dir)).select(
        F.lit("survey").alias("source"), "year", "fips")
    found = {f"{source}_{y}": (F.col("source") == source) & (F.col("year") == y)
             for source, years in (("census", C.CENSUS_YEARS), ("votes", S.YEARS), ("survey", S.YEARS)) for y in years}
    seen = F.lit(False)
    for flag in found.values():
        seen = seen | flag
    rows = census.unionByName(votes).unionByName(survey).filter(F.col("fips").isNotNull() & seen)
    flags = rows.groupBy("fips").agg(*[F.bool_or(flag).alias(name) for name, flag in found.items()])
    complete = F.lit(True)
    for name in found:
        complete = complete & F.col(name)
    return flags.withColumn("complete", complete)


PANEL_REGRESSORS = ("black", "hispanic", "asian", "median_income", "democrat", "total_popn")


def panel_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polling locations on demographics, Democratic share and income over the
    county panel, with region and year effects (first levels omitted)."""
    panel = county_panel(spark, data_dir).filter(F.col("region").isNotNull())
    present = panel.agg(F.array_sort(F.collect_set("region")).alias("r"),
                        F.array_sort(F.collect_set("year")).alias("y")).first()
    cols, terms = [], [*PANEL_REGRESSORS]
    for lv in list(present["r"] or [])[1:]:
        cols.append((F.col("region") == lv).cast("double").alias(f"region_{lv}"))
        terms.append(f"region_{lv}")
    for y in list(present["y"] or [])[1:]:
        cols.append((F.col("year") == y).cast("double").alias(f"year_{y}"))
        terms.append(f"year_{y}")
    design = panel.select("polling_locations", *PANEL_REGRESSORS, *cols)
    coefs, fits = ols(design, terms, "polling_locations")
    fit = fits.first()
    out = coefs.withColumn("stars", significance_stars(F.col("p_value")))
    for name in ("n", "r2", "adj_r2", "residual_se", "f_stat"):
        out = out.withColumn(name, F.lit(fit[name] if fit is not None else None))
    return out


def polling_regression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties whose polling locations changed between every two elections, with what may explain it:
    (fips, region, black, hispanic, income, republican, and the percentage change of each period)."""
    votes, census, regions = _inputs(spark, data_dir)
    change = S.survey_change(S.survey_rollup(spark, data_dir)).filter(F.col("measure") == "polling_locations")
    periods = [p for p, _, _ in S.PERIODS]
    changes = change.groupBy("fips").agg(*[F.max(F.when(F.col("period") == p, F.col("pct"))).alias(p) for p in periods])
    changed = changes.filter(" AND ".join(f"`{p}` <> 0" for p in periods))
    people = C.demographics_by_year(census).select(
        "fips", F.col("black_2012").alias("black"), F.col("hispanic_2012").alias("hispanic"),
        null_if_negative("median_income_2012").alias("income"))
    shares = V.vote_pct_wide(V.vote_share_pivot(V.vote_shares(votes))).groupBy("fips").agg(
        F.avg("republican_2012").alias("republican"))
    return S.with_region(changed.join(people, "fips").join(shares, "fips"), regions).na.drop()


def polling_change_regression(rows: DataFrame) -> DataFrame:
    """Percentage change of polling locations on race, income and party: nationwide for two
    periods, with an indicator for every region but the first, and within each region for the later one."""
    terms = ["black", "hispanic", "income", "republican"]
    later = rows.withColumn("scope", F.col("region"))
    coefs, fits = ols(later, terms, "2012_2016", ["scope"])
    results = coefs.join(fits.select("scope", "n"), "scope").withColumn("period", F.lit("2012_2016"))
    present = sorted(r["region"] for r in rows.select("region").distinct().collect())[1:]
    nation = rows.select("*", *[(F.col("region") == r).cast("double").alias(f"region_{r}") for r in present],
                         F.lit("nation").alias("scope"))
    for period in ("2008_2012", "2012_2016"):
        coefs, fits = ols(nation, [*terms, *[f"region_{r}" for r in present]], period, ["scope"])
        results = results.unionByName(coefs.join(fits.select("scope", "n"), "scope").withColumn("period", F.lit(period)))
    return results.select("scope", "period", "term", "n", "estimate", "std_error", "t_value", "p_value", "ci_low", "ci_high")


PERCENT_CLASSES = (0.0, 20.0, 40.0, 60.0, 80.0, 100.0)
#: Map layers of a yearly measure: where the colour classes begin.
YEARLY_LAYERS = {
    "democrat": PERCENT_CLASSES,
    "voters_per_location": (0.0, 100.0, 250.0, 500.0, 1000.0, 2000.0),
    "workers_per_location": (0.0, 2.0, 4.0, 6.0, 8.0, 10.0),
    "provisional_percent": PERCENT_CLASSES,
    "provisional_per_voters": (0.0, 0.2, 0.4, 0.6, 0.8, 5.0),
}
#: Map layers of the latest census; those without thresholds take the quantiles of their own values.
CENSUS_LAYERS = {"black": None, "median_age": None, "hispanic": PERCENT_CLASSES,
                 "median_income": (0.0, 20_000.0, 40_000.0, 60_000.0, 80_000.0, 100_000.0)}
POLLING_CHANGE_CLASSES = (-100.0, -50.0, 0.0, 50.0, 100.0, 151.0)
LAYER_CLASSES = {**CENSUS_LAYERS, **{f"polling_change_{p}": POLLING_CHANGE_CLASSES for p, _, _ in S.PERIODS},
                 **{f"{m}_{y}": classes for m, classes in YEARLY_LAYERS.items() for y in S.YEARS}}


def county_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value and colour class of every county in every published map.

    Unknown values count as 0, so that no county is missing from a map.
    """
    votes, census, _ = _inputs(spark, data_dir)
    rolled = S.survey_rollup(spark, data_dir)
    people = C.demographics_by_year(census).select("fips", *[F.col(f"{m}_2016").alias(m) for m in CENSUS_LAYERS])
    shares = V.vote_pct_wide(V.vote_share_pivot(V.vote_shares(votes))).groupBy("fips").agg(
        *[F.avg(f"democrat_{y}").alias(f"democrat_{y}") for y in S.YEARS])
    change = S.survey_change(rolled).filter(F.col("measure") == "polling_locations").groupBy("fips").agg(
        *[F.max(F.when(F.col("period") == p, F.col("pct"))).alias(f"polling_change_{p}") for p, _, _ in S.PERIODS])
    ratios = S.survey_ratios(rolled).groupBy("fips").agg(*[
        F.max(F.when(F.col("year") == y, F.col(m))).alias(f"{m}_{y}")
        for m in YEARLY_LAYERS if m != "democrat" for y in S.YEARS])
    counties = S.complete_counties(census, rolled).select("fips")
    for part in (people, shares, change, ratios):
        counties = counties.join(part, "fips", "left")
    counties = counties.withColumn("median_income", null_if_negative("median_income"))
    values = counties.select("fips", F.inline(F.array(*[F.struct(
        F.lit(layer).alias("layer"), F.coalesce(F.col(layer).cast("double"), F.lit(0.0)).alias("value"))
        for layer in LAYER_CLASSES])))
    own = [layer for layer, classes in LAYER_CLASSES.items() if classes is None]
    quantiles = values.filter(F.col("layer").isin(own)).groupBy("layer").agg(
        F.percentile("value", F.array(*map(F.lit, C.MAP_QUANTILES))).alias("_own"))
    fixed = F.create_map(*[x for layer, classes in LAYER_CLASSES.items() if classes
                           for x in (F.lit(layer), F.array(*map(F.lit, classes)))])
    classes = F.coalesce(F.col("_own"), fixed[F.col("layer")])
    return values.join(checked_broadcast(quantiles), "layer", "left").select(
        "fips", "layer", "value", F.size(F.filter(classes, lambda t: t <= F.col("value"))).alias("class"))


def _inputs(spark, data_dir):
    return (read_table(spark, data_dir, "county_votes"), read_table(spark, data_dir, "county_census"),
            region_hierarchy(read_table(spark, data_dir, "region_outline")))


def vote_share_ols_job(spark, data_dir):
    """Least-squares fit of 2016 Democratic vote share on race, Hispanic share and income."""
    votes, census, _ = _inputs(spark, data_dir)
    return vote_share_ols(votes, census)


def regional_ols_job(spark, data_dir):
    """The 2016 vote-share regression fitted separately within each region."""
    return regional_ols(*_inputs(spark, data_dir))


def fixed_effects_ols_job(spark, data_dir):
    """Pooled vote-share regression with region and year effects, term by term with stars."""
    return fixed_effects_ols(*_inputs(spark, data_dir))


def regression_report_job(spark, data_dir):
    """Model-level fit statistics of the pooled fixed-effects regression."""
    return regression_report(*_inputs(spark, data_dir))


def county_master_job(spark, data_dir):
    """The wide county table joining survey, changes, ratios, winners, shares, demographics and region."""
    return county_master(spark, data_dir)


def county_panel_job(spark, data_dir):
    """The county-year panel with fractional changes and differences."""
    return county_panel(spark, data_dir)


def panel_regression_job(spark, data_dir):
    """Polling locations on demographics, party share and income with region and year effects."""
    return panel_regression(spark, data_dir)


def county_panel_changes_job(spark, data_dir):
    """All changes between elections that the county panel reports, one row per county, year and measure."""
    return county_panel_changes(spark, data_dir)


def polling_change_regression_job(spark, data_dir):
    """Whether changes in polling locations go with race, income, party or region; keeps the counties that take part."""
    counties = S.write_table(polling_regression_rows(spark, data_dir),
                             output_dir(spark, "polling-regression-counties", fresh=True))
    return polling_change_regression(counties)


def county_map_layers_job(spark, data_dir):
    """The data behind every published county map."""
    return county_map_layers(spark, data_dir)


def county_source_coverage_job(spark, data_dir):
    """Which counties each source covers in each year, to trace those that joins lose."""
    return county_source_coverage(spark, data_dir)


# Reference SQL (DuckDB, one view per input table); the test suite compares the jobs with it.

def _value_rows(source: str, measures, year: str = "year") -> str:
    return " UNION ALL ".join(
        f"SELECT fips, {year} AS year, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM ({source})" for m in measures)


_SURVEY_VALUES = " UNION ALL ".join(
    f"SELECT fips, {y} AS year, '{m}' AS measure, {m}_{y} AS value FROM r" for y in S.YEARS for m in S.MEASURES)
_PARTY_VALUES = " UNION ALL ".join(
    f"SELECT fips, {y} AS year, '{p}' AS measure, avg({p}_{y}) AS value FROM v GROUP BY fips"
    for y in S.YEARS for p in PANEL_PARTIES)

COUNTY_PANEL_CHANGES_SQL = f"""
WITH r AS ({S.SURVEY_ROLLUP_SQL}), q AS ({S.SURVEY_RATIOS_SQL}), d AS ({C.DEMOGRAPHICS_PANEL_SQL}),
v AS ({V.VOTE_PCT_WIDE_SQL}),
found AS ({_SURVEY_VALUES} UNION ALL {_PARTY_VALUES}
  UNION ALL {_value_rows("SELECT * FROM q", PANEL_RATIOS)}
  UNION ALL {_value_rows("SELECT * FROM d", ("median_age", *C.RACE_NAMES, "hispanic", "median_income", "total_popn"),
                         "CASE WHEN year = 2010 THEN 2008 ELSE year END")}),
every AS (SELECT c.fips, y.year, m.measure FROM (SELECT DISTINCT fips FROM ({S.COMPLETE_COUNTIES_SQL})) c,
          (SELECT unnest({list(S.YEARS)}) AS year) y, (SELECT unnest({list(PANEL_CHANGE_MEASURES)}) AS measure) m),
filled AS (SELECT fips, year, measure,
             CASE WHEN value IS NULL OR measure = 'median_income' AND value < 0 THEN 0.0 ELSE value END AS value
           FROM every LEFT JOIN found USING (fips, year, measure))
SELECT *, value / nullif(lag(value) OVER (PARTITION BY fips, measure ORDER BY year), 0)
          * CASE WHEN value <> 0 THEN 1 END - 1 AS change
FROM filled
"""

_COVERED = {f"{source}_{y}": f"coalesce(bool_or(source = '{source}' AND year = {y}), false)"
            for source, years in (("census", C.CENSUS_YEARS), ("votes", S.YEARS), ("survey", S.YEARS)) for y in years}

COUNTY_SOURCE_COVERAGE_SQL = f"""
WITH rows AS (
  SELECT 'census' AS source, year, state || county AS fips FROM county_census WHERE year IN (2010, 2012, 2016)
  UNION ALL SELECT 'votes', year, CASE WHEN length(fips) = 4 THEN '0' || fips ELSE fips END FROM ({V.VOTE_SHARES_SQL})
  UNION ALL SELECT 'survey', year, fips FROM ({S.CLEANED_JURISDICTIONS_SQL}))
SELECT fips, {", ".join(f"{flag} AS {name}" for name, flag in _COVERED.items())},
       {" AND ".join(_COVERED.values())} AS complete
FROM rows WHERE fips IS NOT NULL GROUP BY fips
"""

_LAYER_VALUES = " UNION ALL ".join([
    *[f"SELECT fips, '{m}' AS layer, {m}_2016 AS value FROM ({C.DEMOGRAPHICS_BY_YEAR_SQL})" for m in CENSUS_LAYERS],
    *[f"SELECT fips, 'democrat_{y}', avg(democrat_{y}) FROM ({V.VOTE_PCT_WIDE_SQL}) GROUP BY fips" for y in S.YEARS],
    f"SELECT fips, 'polling_change_' || period, pct FROM ({S.SURVEY_CHANGE_SQL}) WHERE measure = 'polling_locations'",
    *[f"SELECT fips, '{m}_' || year, {m} FROM ({S.SURVEY_RATIOS_SQL})" for m in YEARLY_LAYERS if m != "democrat"]])

COUNTY_MAP_LAYERS_SQL = f"""
WITH known AS ({_LAYER_VALUES}),
classes AS (SELECT * FROM (VALUES {", ".join(f"('{name}', {list(c) if c else 'NULL'})" for name, c in LAYER_CLASSES.items())})
            t(layer, fixed)),
filled AS (SELECT c.fips, layer, fixed,
             CASE WHEN value IS NULL OR layer = 'median_income' AND value < 0 THEN 0.0 ELSE value END AS value
           FROM (SELECT DISTINCT fips FROM ({S.COMPLETE_COUNTIES_SQL})) c CROSS JOIN classes LEFT JOIN known USING (fips, layer)),
own AS (SELECT layer, quantile_cont(value, {list(C.MAP_QUANTILES)}) AS quantiles FROM filled GROUP BY layer)
SELECT fips, layer, value, CAST(len(list_filter(coalesce(fixed, quantiles), lambda t: t <= value)) AS INTEGER) AS class
FROM filled JOIN own USING (layer)
"""
