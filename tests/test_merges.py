"""Tables that later runs add to: the current incidents and the history of their versions."""

import tempfile

import pytest
from pyspark.sql import functions as F

from civicflow.plans.incidents import (CURRENT_SCHEMA, INCIDENT_HISTORY_SQL, INCIDENT_INGEST_SQL, ingest,
                                       merge_into_current, merge_into_history)
from civicflow.sources.parts import manifest, read_parts, replace_parts
from civicflow.sources.tables import read_table
from civicflow.testing import compare_frames


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="table-")


def test_many_tasks_write_one_part(spark, root):
    joining = "spark.sql.adaptive.coalescePartitions.enabled"  # would join the files of so few rows
    before = spark.conf.get(joining)
    spark.conf.set(joining, "false")
    try:
        replace_parts(spark.range(2000).withColumn("year", F.lit(2017)), root, "year", "id")
    finally:
        spark.conf.set(joining, before)
    table = read_parts(spark, root, "id long, year int")
    assert len(table.inputFiles()) == 8 and table.select("id").distinct().count() == 2000


def test_parts_can_empty_and_return(spark, root):
    rows = spark.createDataFrame([(1, 2017), (2, 2018), (3, None)], "id long, year int")
    replace_parts(rows, root, "year", "id")
    replace_parts(rows.limit(0), root, "year", "id", [2017])
    assert {tuple(r) for r in read_parts(spark, root, "id long, year int").collect()} == {(2, 2018), (3, None)}
    replace_parts(rows.limit(0), root, "year", "id")
    assert read_parts(spark, root, "id long, year int").count() == 0
    replace_parts(rows, root, "year", "id")
    assert read_parts(spark, root, "id long, year int").count() == 3


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_current_table_grows_by_feeds(spark, root, folder, request):
    from civicflow.testing import duckdb_views

    folder = request.getfixturevalue(folder)
    feed, areas = read_table(spark, folder, "incidents"), read_table(spark, folder, "community_areas")
    expected = duckdb_views(folder).execute(INCIDENT_INGEST_SQL).df()
    merge_into_current(ingest(feed.where("updated_on < '2018-02-01'"), areas), root)
    assert not compare_frames(merge_into_current(ingest(feed, areas), root).toPandas(), expected)
    before = manifest(spark, root)
    assert not compare_frames(merge_into_current(ingest(feed, areas), root).toPandas(), expected)
    assert manifest(spark, root) == before  # nothing new, nothing written


def test_a_feed_of_one_year_leaves_the_others_in_place(spark, root, sf_dir):
    feed, areas = read_table(spark, sf_dir, "incidents"), read_table(spark, sf_dir, "community_areas")
    merge_into_current(ingest(feed, areas), root)
    before = manifest(spark, root)
    row = feed.where("year = 2018").limit(1).withColumn("updated_on", F.lit("2030-01-01").cast("timestamp_ntz"))
    merge_into_current(ingest(row, areas), root)
    after = manifest(spark, root)
    assert set(before) == {2017, 2018} == set(after)
    assert after[2017] == before[2017] and after[2018] != before[2018]
    # A version that moves an incident to another year changes both.
    moved = row.withColumn("year", F.lit(2017)).withColumn("updated_on", F.lit("2031-01-01").cast("timestamp_ntz"))
    table = merge_into_current(ingest(moved, areas), root)
    assert manifest(spark, root)[2017] != after[2017]
    assert table.count() == table.select("id").distinct().count()
    assert table.schema == spark.createDataFrame([], CURRENT_SCHEMA).schema


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_history_does_not_depend_on_the_order_of_arrival(spark, root, folder, request):
    from civicflow.testing import duckdb_views

    folder = request.getfixturevalue(folder)
    feed = read_table(spark, folder, "incidents")
    expected = duckdb_views(folder).execute(INCIDENT_HISTORY_SQL).df()
    assert expected["valid_to"].notna().any()
    middle = F.col("updated_on").between("2017-09-01", "2018-03-01")
    merge_into_history(feed.where(~middle), root, ids_per_part=1000)
    assert not compare_frames(merge_into_history(feed, root, ids_per_part=1000).toPandas(), expected)
    before = manifest(spark, root)
    assert not compare_frames(merge_into_history(feed, root, ids_per_part=1000).toPandas(), expected)
    assert manifest(spark, root) == before and len(before) > 1
