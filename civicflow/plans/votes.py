"""Presidential returns: cleaning, vote shares, winners and wide year layouts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.columns import int_text, pad_key
from civicflow.session import output_dir
from civicflow.sources.tables import read_table

ELECTION_YEARS = (2008, 2012, 2016)
# Reporting units in the returns that are not counties.
PSEUDO_COUNTIES = ("Statewide writein", "Maine UOCAVA", "District 99", "Federal Precinct")
MISSING_PARTY = "independent"
PARTIES = ("democrat", "republican", "green", "independent")
WIDE_PARTIES = ("democrat", "independent", "republican")


def vote_shares(votes: DataFrame, years=ELECTION_YEARS) -> DataFrame:
    """Per county key, county name, year and party: summed votes and vote share.

    Each input row contributes candidatevotes / totalvotes; repeated rows are
    kept, as in the source data.  Partial aggregation runs before the shuffle.
    """
    cleaned = (
        votes.filter(F.col("year").isin(*years) & ~F.col("county").isin(*PSEUDO_COUNTIES))
        .withColumn("party", F.coalesce(F.col("party"), F.lit(MISSING_PARTY)))
        .filter(F.col("fips").isNotNull() & F.col("candidatevotes").isNotNull() & F.col("totalvotes").isNotNull())
        .select(int_text("fips").alias("fips"), "county", "year", "party", "candidatevotes", "totalvotes",
                F.try_divide(F.col("candidatevotes"), F.col("totalvotes")).alias("share"))
    )
    return cleaned.groupBy("fips", "county", "year", "party").agg(
        F.sum("candidatevotes").alias("candidatevotes"),
        F.sum("totalvotes").alias("totalvotes"),
        F.sum("share").alias("vote_share"),
    )


def vote_share_pivot(shares: DataFrame, parties=PARTIES) -> DataFrame:
    """One row per county and year; each party's mean vote share in percent."""
    return shares.groupBy("fips", "county", "year").agg(*[
        (F.avg(F.when(F.col("party") == p, F.col("vote_share"))) * F.lit(100.0)).alias(p) for p in parties])


def county_winners(shares: DataFrame) -> DataFrame:
    """Party with the largest share per county and year; ties go to the party
    that sorts first."""
    key = F.struct(F.coalesce(-F.col("vote_share"), F.lit(float("inf"))).alias("neg_share"),
                   F.col("party").alias("party"), F.col("vote_share").alias("vote_share"))
    best = shares.groupBy("fips", "county", "year").agg(F.min(key).alias("_best"))
    return best.select("fips", "county", "year", F.col("_best.party").alias("party"),
                       F.col("_best.vote_share").alias("vote_share"))


def winner_by_year(winners: DataFrame, years=ELECTION_YEARS) -> DataFrame:
    """Winning party per county key, one column per year.

    A key with two winner rows in one year (two county names under one key) is
    ambiguous, and the job fails instead of picking one.
    """
    aggs = []
    for y in years:
        aggs += [F.max(F.when(F.col("year") == y, F.col("party"))).alias(f"_w{y}"),
                 F.count_if(F.col("year") == y).alias(f"_n{y}")]
    per_fips = winners.groupBy("fips").agg(*aggs)
    most = F.greatest(*[F.col(f"_n{y}") for y in years], F.lit(0))
    problem = F.concat(F.lit("several winners for one county key in one year: "), F.coalesce("fips", F.lit("none")))
    # As a filter the check runs whichever columns are read later.
    checked = per_fips.filter(F.when(most > 1, F.raise_error(problem).cast("boolean")).otherwise(F.lit(True)))
    return checked.select("fips", *[F.col(f"_w{y}").alias(f"winner_{y}") for y in years])


def vote_pct_wide(pivot: DataFrame, years=ELECTION_YEARS) -> DataFrame:
    """Party percentages of the election years side by side, keyed by the padded
    county code; only keys present in every year (all combinations when a key
    has several rows in a year)."""
    padded = pivot.withColumn("fips", pad_key("fips", 4))
    out = None
    for y in years:
        part = padded.filter(F.col("year") == y).select(
            "fips", *[F.col(p).alias(f"{p}_{y}") for p in WIDE_PARTIES])
        out = part if out is None else out.join(part, "fips", "inner")
    return out


def write_by_year(shares: DataFrame, path: str) -> DataFrame:
    """Write shares partitioned by year, replacing only the years present, and
    read them back (a filter on year reads only that year's folder)."""
    (shares.repartition("year").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path))
    back = shares.sparkSession.read.parquet(path)
    return back.select("fips", "county", F.col("year").cast("int").alias("year"), "party",
                       "candidatevotes", "totalvotes", "vote_share")


def _shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return vote_shares(read_table(spark, data_dir, "county_votes"))


def vote_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned presidential returns: summed votes and vote share per county, year and party."""
    return _shares(spark, data_dir)


def vote_shares_by_year_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Vote shares written as one partition per election year and read back."""
    tag = hashlib.sha1(data_dir.encode()).hexdigest()[:10]
    return write_by_year(_shares(spark, data_dir), out_path or output_dir(spark, f"vote_shares_by_year/{tag}"))


def vote_share_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per county and year with each party's vote share in percent."""
    return vote_share_pivot(_shares(spark, data_dir))


def county_winners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The party with the largest vote share per county and year (ties to the first party name)."""
    return county_winners(_shares(spark, data_dir))


def winner_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning party per county key, one column per election year; ambiguous keys fail the job."""
    return winner_by_year(county_winners(_shares(spark, data_dir)))


def vote_pct_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party percentages of the three election years side by side, keyed by the padded county code."""
    return vote_pct_wide(vote_share_pivot(_shares(spark, data_dir)))


# Reference SQL (DuckDB, one view per input table).
VOTE_SHARES_SQL = """
SELECT fips, county, year, party, sum(candidatevotes) AS candidatevotes, sum(totalvotes) AS totalvotes,
       sum(share) AS vote_share
FROM (
  SELECT CAST(CAST(fips AS BIGINT) AS VARCHAR) AS fips, county, year,
         coalesce(party, 'independent') AS party, candidatevotes, totalvotes,
         CASE WHEN totalvotes <> 0 THEN candidatevotes / totalvotes END AS share
  FROM county_votes
  WHERE year IN (2008, 2012, 2016)
    AND county NOT IN ('Statewide writein', 'Maine UOCAVA', 'District 99', 'Federal Precinct')
    AND fips IS NOT NULL AND candidatevotes IS NOT NULL AND totalvotes IS NOT NULL
)
GROUP BY fips, county, year, party
"""

VOTE_SHARE_PIVOT_SQL = f"""
SELECT fips, county, year,
  100.0 * avg(vote_share) FILTER (WHERE party = 'democrat') AS democrat,
  100.0 * avg(vote_share) FILTER (WHERE party = 'republican') AS republican,
  100.0 * avg(vote_share) FILTER (WHERE party = 'green') AS green,
  100.0 * avg(vote_share) FILTER (WHERE party = 'independent') AS independent
FROM ({VOTE_SHARES_SQL}) GROUP BY fips, county, year
"""

COUNTY_WINNERS_SQL = f"""
SELECT fips, county, year, party, vote_share FROM (
  SELECT *, row_number() OVER (PARTITION BY fips, county, year
                               ORDER BY vote_share DESC NULLS LAST, party) AS rn
  FROM ({VOTE_SHARES_SQL})) WHERE rn = 1
"""

WINNER_BY_YEAR_SQL = f"""
SELECT fips,
  max(party) FILTER (WHERE year = 2008) AS winner_2008,
  max(party) FILTER (WHERE year = 2012) AS winner_2012,
  max(party) FILTER (WHERE year = 2016) AS winner_2016
FROM ({COUNTY_WINNERS_SQL}) GROUP BY fips
"""

VOTE_PCT_WIDE_SQL = f"""
WITH p AS (SELECT CASE WHEN length(fips) = 4 THEN '0' || fips ELSE fips END AS fips, year,
                  democrat, independent, republican FROM ({VOTE_SHARE_PIVOT_SQL}))
SELECT a.fips, a.democrat AS democrat_2008, a.independent AS independent_2008, a.republican AS republican_2008,
       b.democrat AS democrat_2012, b.independent AS independent_2012, b.republican AS republican_2012,
       c.democrat AS democrat_2016, c.independent AS independent_2016, c.republican AS republican_2016
FROM p a JOIN p b ON a.fips = b.fips AND b.year = 2012 JOIN p c ON a.fips = c.fips AND c.year = 2016
WHERE a.year = 2008
"""
VOTE_SHARES_BY_YEAR_SQL = VOTE_SHARES_SQL
