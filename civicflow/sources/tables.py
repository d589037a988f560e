"""Readers for the workload tables, one Parquet file or folder per table.

Every table has an explicit schema, so a reader never infers key types (county
keys keep their leading zeros as strings) and streaming reads can start before
any file exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layouts of the raw inputs, as DDL.
SCHEMAS: dict[str, str] = {
    "region_outline": "region INT, division INT, state_fips STRING, name STRING, line_no BIGINT",
    "county_votes": (
        "year INT, state STRING, state_po STRING, county STRING, fips STRING, office STRING, "
        "candidate STRING, party STRING, candidatevotes BIGINT, totalvotes BIGINT, version STRING"
    ),
    "survey_2008": (
        "fips_code STRING, jurisname STRING, state_ STRING, a1 STRING, c1a STRING, c1b STRING, "
        "d2a STRING, d3 STRING, e1 STRING, e2a STRING, f1a STRING, comments STRING"
    ),
    "survey_2012": (
        "fipscode STRING, jurisdiction STRING, state STRING, qa1a STRING, qc1a STRING, qc1b STRING, "
        "qd2a STRING, qd3a STRING, qe1a STRING, qe1b STRING, qf1a STRING, comments STRING"
    ),
    "survey_2016": (
        "fipscode STRING, jurisdictionname STRING, state STRING, a1a STRING, c1a STRING, c1b STRING, "
        "d2a STRING, d3a STRING, e1a STRING, e1b STRING, f1a STRING, comments STRING"
    ),
    "incidents": (
        "id BIGINT, case_number STRING, date TIMESTAMP_NTZ, block STRING, iucr STRING, "
        "primary_type STRING, description STRING, location_description STRING, arrest BOOLEAN, "
        "domestic BOOLEAN, beat STRING, district STRING, ward STRING, community_area STRING, "
        "fbi_code STRING, year INT, updated_on TIMESTAMP_NTZ, "
        "location STRUCT<type: STRING, coordinates: ARRAY<DOUBLE>>"
    ),
    "community_areas": "area_numbe STRING, community STRING",
    "block_groups": (
        "statefp STRING, countyfp STRING, tractce STRING, blkgrpce STRING, affgeoid STRING, "
        "aland BIGINT, rings ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>"
    ),
    "bg_census": (
        "name STRING, state STRING, county STRING, tract STRING, block_group STRING, "
        "total_population DOUBLE, white_alone DOUBLE, black_alone DOUBLE, asian_alone DOUBLE, "
        "hispanic_latino DOUBLE, median_household_income DOUBLE, avg_household_size_owner DOUBLE, "
        "avg_household_size_renter DOUBLE"
    ),
    "projects": (
        "projectid STRING, teacher_acctid STRING, schoolid STRING, school_ncesid STRING, "
        "school_latitude DOUBLE, school_longitude DOUBLE, school_city STRING, school_state STRING, "
        "school_metro STRING, school_district STRING, school_county STRING, school_charter STRING, "
        "school_magnet STRING, teacher_prefix STRING, primary_focus_subject STRING, "
        "primary_focus_area STRING, secondary_focus_subject STRING, secondary_focus_area STRING, "
        "resource_type STRING, poverty_level STRING, grade_level STRING, "
        "total_price_including_optional_support DOUBLE, students_reached DOUBLE, "
        "eligible_double_your_impact_match STRING, date_posted TIMESTAMP_NTZ, "
        "datefullyfunded TIMESTAMP_NTZ"
    ),
    "credit": (
        "personid BIGINT, seriousdlqin2yrs INT, revolvingutilizationofunsecuredlines DOUBLE, age INT, "
        "zipcode STRING, numberoftime30_59dayspastduenotworse INT, debtratio DOUBLE, "
        "monthlyincome DOUBLE, numberofopencreditlinesandloans INT, numberoftimes90dayslate INT, "
        "numberrealestateloansorlines INT, numberoftime60_89dayspastduenotworse INT, "
        "numberofdependents DOUBLE"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir``; known tables get their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = 1,
                file_glob: str | None = None) -> DataFrame:
    """Read the Parquet files of table ``name`` in ``folder`` as a stream, oldest
    file first; ``file_glob`` restricts which file names belong to the table.
    Without ``files_per_batch``, a batch takes all files that have arrived."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)
