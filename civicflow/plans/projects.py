"""School fundraising projects: late-funding label, expanding-window temporal
folds, per-fold imputation learnt on training rows, category vocabularies,
indicator columns, and profiling of the raw table.

Folds are a handful of date quadruples derived from parameters; rows are
assigned to them with array expressions in one scan (no join), and per-fold
statistics are grouped aggregations keyed by fold.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.columns import flag_not_equal, whole_days_between
from civicflow.operators.features import (column_medians, column_modes, indicator_names, levels_of, one_hot,
                                          vocabulary)
from civicflow.operators.ordered import global_running_sums
from civicflow.operators.profile import (box_plot_stats, correlation_matrix, missing_patterns, null_counts,
                                         summary_stats)
from civicflow.session import cut_lineage, output_dir
from civicflow.sources.tables import SCHEMAS, read_table

PRICE, STUDENTS = "total_price_including_optional_support", "students_reached"
NUMERIC_FEATURES = (PRICE, STUDENTS)
FLAG_COLUMNS = ("school_charter", "school_magnet", "eligible_double_your_impact_match")
FILLED_CATEGORIES = ("school_metro", "primary_focus_subject", "primary_focus_area", "teacher_prefix",
                     "poverty_level", "resource_type", "grade_level")
CODED_CATEGORIES = ("school_metro", "primary_focus_subject", "primary_focus_area", "secondary_focus_subject",
                    "secondary_focus_area", "teacher_prefix", "poverty_level", "resource_type", "grade_level",
                    "school_state")
LATE_AFTER_DAYS = 60


@dataclass(frozen=True)
class Fold:
    fold: int
    train_start: dt.date
    train_end: dt.date
    test_start: dt.date
    test_end: dt.date


def add_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    last = [31, 29 if year % 4 == 0 and (year % 100 != 0 or year % 400 == 0) else 28, 31, 30, 31, 30, 31, 31,
            30, 31, 30, 31][month - 1]
    return dt.date(year, month, min(d.day, last))


def temporal_folds(start: dt.date = dt.date(2012, 1, 1), end: dt.date = dt.date(2013, 12, 31),
                   window_months: int = 6, gap_days: int = 60) -> list[Fold]:
    """Expanding-window folds: train from ``start`` to ``gap + 2`` days before
    each test window; test windows of ``window_months`` months, also ending
    ``gap + 2`` days early.  New folds are added while the previous test window
    ends before ``end - (gap + 1)`` days."""
    folds: list[Fold] = []
    limit = end - dt.timedelta(days=gap_days + 1)
    i = 1
    while True:
        test_start = add_months(start, i * window_months)
        fold = Fold(i, start, test_start - dt.timedelta(days=gap_days + 2), test_start,
                    add_months(test_start, window_months) - dt.timedelta(days=gap_days + 2))
        folds.append(fold)
        if not fold.test_end < limit:
            break
        i += 1
    return folds


def _ts(d: dt.date) -> Column:
    return F.lit(dt.datetime(d.year, d.month, d.day)).cast("timestamp_ntz")


def distinct_projects(projects: DataFrame) -> DataFrame:
    """One row per projectid (repeated rows are identical copies)."""
    return projects.dropDuplicates(["projectid"])


def funding_label(projects: DataFrame, late_after: int = LATE_AFTER_DAYS, unfunded: int | None = 0) -> DataFrame:
    """target = 1 when whole days from posting to full funding exceed ``late_after``;
    a project never funded gets ``unfunded`` (0 by default, as if on time)."""
    elapsed = whole_days_between("date_posted", "datefullyfunded")
    target = (F.when(F.col("datefullyfunded").isNull(), F.lit(unfunded))
              .when(elapsed > late_after, F.lit(1)).otherwise(F.lit(0)))
    return projects.withColumn("target", target.cast("int"))


def fold_roles(folds: list[Fold], ts: str = "date_posted") -> Column:
    """Array of (fold, role) structs whose inclusive date bounds contain ``ts``."""
    entries = []
    for f in folds:
        for role, lo, hi in (("train", f.train_start, f.train_end), ("test", f.test_start, f.test_end)):
            entries.append(F.when(F.col(ts).between(_ts(lo), _ts(hi)),
                                  F.struct(F.lit(f.fold).alias("fold"), F.lit(role).alias("role"))))
    return F.filter(F.array(*entries), lambda x: x.isNotNull())


def assign_folds(projects: DataFrame, folds: list[Fold]) -> DataFrame:
    """One row per project, fold and role it falls in (gap rows get none)."""
    return projects.select("*", F.inline(fold_roles(folds)))


def fold_counts(projects: DataFrame, folds: list[Fold]) -> DataFrame:
    """Fold bounds with their distinct-project counts, from one scan."""
    aggs = []
    for f in folds:
        aggs += [F.count_if(F.col("date_posted").between(_ts(f.train_start), _ts(f.train_end))).alias(f"tr{f.fold}"),
                 F.count_if(F.col("date_posted").between(_ts(f.test_start), _ts(f.test_end))).alias(f"te{f.fold}")]
    counts = distinct_projects(projects).agg(*aggs).first()
    spark = projects.sparkSession
    return spark.createDataFrame(
        [(f.fold, f.train_start, f.train_end, f.test_start, f.test_end, counts[f"tr{f.fold}"], counts[f"te{f.fold}"])
         for f in folds],
        "fold int, train_start date, train_end date, test_start date, test_end date, train_rows bigint, "
        "test_rows bigint")


def fill_values(assigned: DataFrame) -> DataFrame:
    """Per fold: medians of the numeric features and modes of the categorical
    ones, learnt on that fold's training rows only, as text."""
    train = assigned.filter(F.col("role") == "train")
    meds = column_medians(train, list(NUMERIC_FEATURES), ["fold"]).select(
        "fold", "column", F.lit("median").alias("kind"), F.col("median").cast("string").alias("value"))
    modes = column_modes(train, list(FILLED_CATEGORIES), ["fold"]).select(
        "fold", "column", F.lit("mode").alias("kind"), F.col("mode").alias("value"))
    columns = [*NUMERIC_FEATURES, *FILLED_CATEGORIES]
    grid = train.select("fold").distinct().select(
        "fold", F.explode(F.array(*[F.lit(c) for c in columns])).alias("column"))
    found = meds.unionByName(modes)
    kinds = F.when(F.col("column").isin(*NUMERIC_FEATURES), F.lit("median")).otherwise(F.lit("mode"))
    return grid.join(found.drop("kind"), ["fold", "column"], "left").select(
        F.col("fold").cast("int"), "column", kinds.alias("kind"), "value")


def prepared_projects(projects: DataFrame, folds: list[Fold]) -> DataFrame:
    """Label, 0/1 flags and fold roles; identifiers other than projectid dropped."""
    labelled = funding_label(distinct_projects(projects))
    flags = [flag_not_equal(c, "f").alias(c) for c in FLAG_COLUMNS]
    base = labelled.select("projectid", "date_posted", *NUMERIC_FEATURES, *FILLED_CATEGORIES, *flags, "target")
    return assign_folds(base, folds)


def filled_projects(projects: DataFrame, folds: list[Fold]) -> DataFrame:
    """Fold rows with missing features filled by values learnt on the fold's training rows."""
    assigned = prepared_projects(projects, folds)
    fills = fill_values(assigned)
    wide_fill = fills.groupBy("fold").agg(*[F.max(F.when(F.col("column") == c, F.col("value"))).alias(f"_f_{c}")
                                           for c in [*NUMERIC_FEATURES, *FILLED_CATEGORIES]])
    joined = assigned.join(F.broadcast(wide_fill), "fold", "left")
    return joined.select(
        "fold", "role", "projectid", "target", *FLAG_COLUMNS,
        *[F.coalesce(F.col(c), F.col(f"_f_{c}").cast("double")).alias(c) for c in NUMERIC_FEATURES],
        *[F.coalesce(F.col(c), F.col(f"_f_{c}")).alias(c) for c in FILLED_CATEGORIES])


def training_sets(projects: DataFrame, folds: list[Fold]) -> tuple[DataFrame, list[str]]:
    """The full preparation: per fold, fill values learnt on its training rows
    applied to both sides, then indicator columns over one shared vocabulary.

    Returns the prepared rows (fold, role, projectid, target, features...) and
    the feature column names.
    """
    levels = levels_of(distinct_projects(projects), list(FILLED_CATEGORIES))
    filled = filled_projects(projects, folds)
    names = indicator_names(levels, filled.columns)
    features = [*NUMERIC_FEATURES, *FLAG_COLUMNS, *[name for c in FILLED_CATEGORIES for name in names[c]]]
    return one_hot(filled, levels, drop_source=True), features


def approx_quantiles(projects: DataFrame, column: str = PRICE, quantiles=(0.0, 0.2, 0.4, 0.6, 0.8, 1.0),
                     accuracy: int = 10_000) -> DataFrame:
    """Quantile edges from a fixed-size sketch per task (relative rank error
    about 1/accuracy); the end points are the exact minimum and maximum."""
    inner = [q for q in quantiles if 0.0 < q < 1.0]
    row = projects.agg(F.min(column).alias("lo"), F.max(column).alias("hi"),
                       F.percentile_approx(column, inner, accuracy).alias("mid")).first()
    values = dict(zip(inner, row["mid"] or []))
    out = [(float(q), float(row["lo"] if q == 0.0 else row["hi"] if q == 1.0 else values[q])) for q in quantiles]
    return projects.sparkSession.createDataFrame(out, "q double, edge double")


def earlier_outcomes(projects: DataFrame, key: str, name: str) -> DataFrame:
    """(key, time, <name>_projects, <name>_late_rate): what was known about a key's projects at each posting time.

    A project's outcome is known ``LATE_AFTER_DAYS`` + 1 days after its posting.
    Postings and known outcomes are counted by key and time, merged in time order
    and summed up by range-sorted running sums, so a key with very many projects
    never collects in one task.
    """
    known = F.col("date_posted") + F.expr(f"INTERVAL {LATE_AFTER_DAYS + 1} DAYS")
    events = projects.select(key, F.inline(F.array(
        F.struct(F.col("date_posted").alias("time"), F.lit(0).alias("known"), F.lit(0).alias("late")),
        F.struct(known.alias("time"), F.lit(1).alias("known"), F.col("target").alias("late")))))
    counts = events.groupBy(key, "time").agg(F.sum("known").alias("known"), F.sum("late").alias("late"))
    # Outcomes that become known at the time of a posting count for it, so each time is summed up whole.
    running = global_running_sums(counts, [F.col(key).asc_nulls_first(), F.col("time")],
                                  {"_known": "known", "_late": "late"})
    before = running.groupBy(key).agg(F.min(F.col("_known") - F.col("known")).alias("_known_before"),
                                      F.min(F.col("_late") - F.col("late")).alias("_late_before"))
    total, late = F.col("_known") - F.col("_known_before"), F.col("_late") - F.col("_late_before")
    return running.join(before, key).select(key, "time", total.cast("long").alias(f"{name}_projects"),
                                            F.try_divide(late, total).alias(f"{name}_late_rate"))


def history_features(projects: DataFrame) -> DataFrame:
    """For every project, how many earlier projects of its teacher and of its school have a known
    outcome at its posting, and which share of them was funded late."""
    rows = cut_lineage(funding_label(distinct_projects(
        projects.select("projectid", "teacher_acctid", "schoolid", "date_posted", "datefullyfunded"))))
    out = rows.select("projectid", "teacher_acctid", "schoolid", F.col("date_posted").alias("time"))
    for key, name in (("teacher_acctid", "teacher"), ("schoolid", "school")):
        out = out.join(earlier_outcomes(rows, key, name), [key, "time"], "left")
    return out.select("projectid", *[column for name in ("teacher", "school") for column in (
        F.coalesce(f"{name}_projects", F.lit(0)).alias(f"{name}_projects"), f"{name}_late_rate")])


def _projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "projects")


def funding_label_job(spark, data_dir):
    """Projects labelled 1 when full funding took more than sixty whole days."""
    return funding_label(distinct_projects(_projects(spark, data_dir))).select(
        "projectid", "date_posted", "datefullyfunded", "target")


def project_history_features_job(spark, data_dir):
    """Earlier projects of each project's teacher and school, and how often they were funded late."""
    return history_features(_projects(spark, data_dir))


def project_folds_job(spark, data_dir):
    """Expanding-window temporal folds with their training and test project counts."""
    return fold_counts(_projects(spark, data_dir), temporal_folds())


def project_fold_assignment_job(spark, data_dir):
    """The training or test side of each fold every project falls on, with its label."""
    labelled = funding_label(distinct_projects(_projects(spark, data_dir)))
    return assign_folds(labelled, temporal_folds()).select("projectid", "fold", "role", "target")


def project_fill_values_job(spark, data_dir):
    """Per fold, the medians and modes used to fill missing features, learnt on training rows."""
    return fill_values(prepared_projects(_projects(spark, data_dir), temporal_folds()))


def project_category_codes_job(spark, data_dir):
    """Integer codes of every categorical project column (sorted levels)."""
    return vocabulary(_projects(spark, data_dir), list(CODED_CATEGORIES))


def project_dummies_job(spark, data_dir):
    """Indicator columns for every categorical project column, one shared vocabulary."""
    projects = _projects(spark, data_dir)
    return one_hot(projects.select("projectid", *CODED_CATEGORIES), levels_of(projects, list(CODED_CATEGORIES)),
                   drop_source=True)


def project_training_sets_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepared train and test rows of every fold, written one folder per fold and role."""
    prepared, _ = training_sets(_projects(spark, data_dir), temporal_folds())
    path = out_dir or output_dir(spark, "project_training_sets", fresh=True)
    prepared.write.partitionBy("fold", "role").parquet(path)
    return spark.read.parquet(path)


def project_box_plot_stats_job(spark, data_dir):
    """Box-and-whisker statistics of project price and students reached."""
    return box_plot_stats(_projects(spark, data_dir), [PRICE, STUDENTS])


def project_null_counts_job(spark, data_dir):
    """Missing values per projects column."""
    return null_counts(_projects(spark, data_dir))


def project_missing_patterns_job(spark, data_dir):
    """Row counts per combination of missing project columns."""
    return missing_patterns(_projects(spark, data_dir))


def approx_price_quantiles_job(spark, data_dir):
    """Approximate quintile edges of project price (exact minimum and maximum)."""
    return approx_quantiles(_projects(spark, data_dir))


# Reference SQL (DuckDB, one view per input table).

DISTINCT_SQL = "SELECT DISTINCT ON (projectid) * FROM projects"

FUNDING_LABEL_SQL = f"""
SELECT projectid, date_posted, datefullyfunded,
  CAST(CASE WHEN datefullyfunded IS NOT NULL AND datediff('day', date_posted, datefullyfunded)
                 - CASE WHEN datefullyfunded - INTERVAL (datediff('day', date_posted, datefullyfunded)) DAY
                             < date_posted THEN 1 ELSE 0 END > 60 THEN 1 ELSE 0 END AS INTEGER) AS target
FROM ({DISTINCT_SQL})
"""

PROJECT_HISTORY_FEATURES_SQL = f"""
WITH l AS (SELECT d.projectid, d.teacher_acctid, d.schoolid, d.date_posted, t.target
           FROM ({DISTINCT_SQL}) d JOIN ({FUNDING_LABEL_SQL}) t ON d.projectid = t.projectid),
t AS (SELECT a.projectid, count(b.projectid) AS n, avg(b.target) AS late FROM l a LEFT JOIN l b
      ON a.teacher_acctid = b.teacher_acctid AND b.date_posted + INTERVAL 61 DAY <= a.date_posted GROUP BY a.projectid),
s AS (SELECT a.projectid, count(b.projectid) AS n, avg(b.target) AS late FROM l a LEFT JOIN l b
      ON a.schoolid = b.schoolid AND b.date_posted + INTERVAL 61 DAY <= a.date_posted GROUP BY a.projectid)
SELECT t.projectid, t.n AS teacher_projects, t.late AS teacher_late_rate, s.n AS school_projects, s.late AS school_late_rate
FROM t JOIN s ON t.projectid = s.projectid
"""

_FOLDS_SQL = """
SELECT * FROM (VALUES
  (1, DATE '2012-01-01', DATE '2012-04-30', DATE '2012-07-01', DATE '2012-10-31'),
  (2, DATE '2012-01-01', DATE '2012-10-31', DATE '2013-01-01', DATE '2013-04-30'),
  (3, DATE '2012-01-01', DATE '2013-04-30', DATE '2013-07-01', DATE '2013-10-31'))
  f(fold, train_start, train_end, test_start, test_end)
"""

PROJECT_FOLDS_SQL = f"""
SELECT CAST(f.fold AS INTEGER) AS fold, f.train_start, f.train_end, f.test_start, f.test_end,
  (SELECT count(*) FROM ({DISTINCT_SQL}) p WHERE p.date_posted BETWEEN f.train_start AND f.train_end) AS train_rows,
  (SELECT count(*) FROM ({DISTINCT_SQL}) p WHERE p.date_posted BETWEEN f.test_start AND f.test_end) AS test_rows
FROM ({_FOLDS_SQL}) f
"""

PROJECT_FOLD_ASSIGNMENT_SQL = f"""
WITH l AS ({FUNDING_LABEL_SQL}), f AS ({_FOLDS_SQL})
SELECT l.projectid, CAST(f.fold AS INTEGER) AS fold, 'train' AS role, l.target FROM l JOIN f
  ON l.date_posted BETWEEN f.train_start AND f.train_end
UNION ALL
SELECT l.projectid, CAST(f.fold AS INTEGER) AS fold, 'test' AS role, l.target FROM l JOIN f
  ON l.date_posted BETWEEN f.test_start AND f.test_end
"""

PROJECT_FILL_VALUES_SQL = f"""
WITH f AS ({_FOLDS_SQL}),
t AS (SELECT f.fold, p.* FROM ({DISTINCT_SQL}) p JOIN f ON p.date_posted BETWEEN f.train_start AND f.train_end),
num AS (SELECT fold, col AS "column", 'median' AS kind, CAST(median(v) AS VARCHAR) AS value
        FROM t UNPIVOT INCLUDE NULLS (v FOR col IN ({PRICE}, {STUDENTS})) GROUP BY fold, col),
cat AS (SELECT fold, col, v, count(*) AS n FROM t
        UNPIVOT (v FOR col IN ({", ".join(FILLED_CATEGORIES)})) GROUP BY fold, col, v),
modes AS (SELECT fold, col AS "column", 'mode' AS kind, v AS value FROM (
           SELECT *, row_number() OVER (PARTITION BY fold, col ORDER BY n DESC, v) AS rn FROM cat) WHERE rn = 1),
grid AS (SELECT DISTINCT fold, unnest([{", ".join(f"'{c}'" for c in (*NUMERIC_FEATURES, *FILLED_CATEGORIES))}])
         AS "column" FROM t)
SELECT CAST(grid.fold AS INTEGER) AS fold, grid."column",
       CASE WHEN grid."column" IN ('{PRICE}', '{STUDENTS}') THEN 'median' ELSE 'mode' END AS kind, x.value
FROM grid LEFT JOIN (SELECT * FROM num UNION ALL SELECT * FROM modes) x
  ON grid.fold = x.fold AND grid."column" = x."column"
"""

PROJECT_CATEGORY_CODES_SQL = f"""
SELECT col AS "column", level, CAST(row_number() OVER (PARTITION BY col ORDER BY level) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT col, level FROM projects UNPIVOT (level FOR col IN ({", ".join(CODED_CATEGORIES)})))
"""

PROJECT_BOX_PLOT_STATS_SQL = f"""
WITH l AS (SELECT col AS "column", v FROM projects UNPIVOT (v FOR col IN ({PRICE}, {STUDENTS}))),
q AS (SELECT "column", quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY "column")
SELECT q."column", q1, median, q3, q3 - q1 AS iqr,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN l ON q."column" = l."column" GROUP BY q."column", q1, median, q3
"""

PROJECT_COLUMNS = tuple(part.strip().split(" ")[0] for part in SCHEMAS["projects"].split(","))

PROJECT_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM projects"
    for c in PROJECT_COLUMNS)

PROJECT_MISSING_PATTERNS_SQL = f"""
SELECT concat_ws(',', {", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in PROJECT_COLUMNS)}) AS pattern,
       count(*) AS rows
FROM projects GROUP BY pattern
"""


PROFILED_NUMERIC = (PRICE, STUDENTS, "school_latitude", "school_longitude")


def project_summary_stats_job(spark, data_dir):
    """Count, mean, deviation, extremes and quartiles of the numeric project columns."""
    return summary_stats(_projects(spark, data_dir), list(PROFILED_NUMERIC))


def project_correlation_matrix_job(spark, data_dir):
    """Pairwise Pearson correlations among the numeric project columns."""
    return correlation_matrix(_projects(spark, data_dir), list(PROFILED_NUMERIC))


PROJECT_SUMMARY_STATS_SQL = f"""
SELECT "column", count(v) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
  min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
  max(v) AS max
FROM projects UNPIVOT INCLUDE NULLS (v FOR "column" IN ({", ".join(PROFILED_NUMERIC)}))
GROUP BY "column"
"""
