"""Round trips through the file sources and sinks, on files written here."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from civicflow.operators.clean import drop_repeated_names, drop_zero_rows, mask_values, outer_align, select_by_type
from civicflow.sources.files import (read_csv_table, read_csv_typed, read_geojson_polygons, read_json_records,
                                     write_csv, write_partitioned)


def test_csv_round_trip_keeps_keys_as_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame([("01001", 3.5, "a"), ("17031", None, "b")], "fips string, v double, t string")
    write_csv(df, os.path.join(folder, "out"))
    typed = read_csv_typed(spark, os.path.join(folder, "out"), {"fips": "string", "v": "double"})
    assert sorted(tuple(r) for r in typed.collect()) == [("01001", 3.5), ("17031", None)]
    inferred = read_csv_table(spark, os.path.join(folder, "out"))
    assert inferred.count() == 2


def test_cp1252_text_is_repaired(spark):
    folder = tempfile.mkdtemp(prefix="cp1252-")
    path = os.path.join(folder, "survey.csv")
    # A made-up row whose name holds a right single quote (byte 0x92 in cp1252).
    with open(path, "wb") as fh:
        fh.write("key,name\n0101,O’BRIEN COUNTY\n".encode("cp1252"))
    got = read_csv_typed(spark, path, {"key": "string", "name": "string"}, encoding="cp1252").first()
    assert tuple(got) == ("0101", "O’BRIEN COUNTY")


def test_json_records_filter_project_limit(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    path = os.path.join(folder, "records.json")
    with open(path, "w") as fh:
        for i in range(10):
            fh.write(json.dumps({"id": i, "kind": "A" if i % 2 else "B", "extra": "x"}) + "\n")
    got = read_json_records(spark, path, "id long, kind string, extra string", F.col("kind") == "A", ["id"], 3)
    rows = [r["id"] for r in got.collect()]
    assert len(rows) == 3 and all(i % 2 == 1 for i in rows)


def test_geojson_polygons_and_multipolygons(spark):
    folder = tempfile.mkdtemp(prefix="geo-")
    path = os.path.join(folder, "areas.geojson")
    square = [[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "id": "a", "properties": {"name": "A"},
         "geometry": {"type": "Polygon", "coordinates": [square]}},
        {"type": "Feature", "id": "b", "properties": {"name": "B"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[square], [[[p[0] + 5, p[1]] for p in square]]]}}]}
    with open(path, "w") as fh:
        json.dump(doc, fh)
    got = {r["feature_id"]: r for r in read_geojson_polygons(spark, path, ["name"]).collect()}
    assert got["a"]["name"] == "A" and len(got["a"]["rings"]) == 1 and got["a"]["max_x"] == 1.0
    assert len(got["b"]["rings"]) == 2 and got["b"]["max_x"] == 6.0


def test_partitioned_sink_replaces_one_year(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="part-"), "t")
    write_partitioned(spark.createDataFrame([(2008, 1), (2012, 2)], "year int, v int"), folder, "year")
    write_partitioned(spark.createDataFrame([(2012, 3)], "year int, v int"), folder, "year")
    back = spark.read.parquet(folder)
    assert sorted(tuple(r) for r in back.select("year", "v").collect()) == [(2008, 1), (2012, 3)]
    assert back.filter("year = 2008").count() == 1


def test_cleaning_helpers(spark):
    df = spark.createDataFrame([(1, 0.0, -1.0, "x"), (2, None, 3.0, "y"), (3, 5.0, float("inf"), "z")],
                               "id int, a double, b double, s string")
    assert select_by_type(df).columns == ["id", "a", "b"]
    assert sorted(r["id"] for r in drop_zero_rows(df, ["a"]).collect()) == [2, 3]
    masked = {r["id"]: r["b"] for r in mask_values(df, ["b"], [-1.0, float("inf")]).collect()}
    assert masked == {1: None, 2: 3.0, 3: None}
    left = spark.createDataFrame([("r1", 1)], "g string, v2008 int")
    right = spark.createDataFrame([("r2", 2)], "g string, v2012 int")
    assert outer_align([left, right], ["g"]).count() == 2
    dup = spark.createDataFrame([(1, 2)], "a int, b int").toDF("a", "a")
    assert drop_repeated_names(dup).columns == ["a"]
