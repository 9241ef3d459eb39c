"""Reading CSV lines into typed rows, and home places, zones and distances of card transactions. All rows are made up."""

import csv
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shoplens.operators import geo, quality
from shoplens.sources import csv_lines


def lines(spark, *files):
    return spark.createDataFrame([(f, n, line) for f, held in files for n, line in held], "file_id long, line_no long, line string")


def test_lines_are_split_like_a_csv_reader_does(spark):
    held = ["a,b", "", ",", '"a,b",c', '"a ""quoted"" b",""', r'x\,"y\,z\c",\b', '"""",é', '"a,"",b",c', "plain", 'x,"a""b,""c"']
    frame = spark.createDataFrame(list(enumerate(held)), "i int, line string")
    got = [r.v for r in frame.select("i", csv_lines.split_line(F.col("line")).alias("v")).orderBy("i").collect()]
    assert got == [next(csv.reader([x]), [""]) or [""] for x in held]


HEADER = "order_id,signup_time,purchase_time,purchase_value,source,zipcode"
GOOD = "7,2014-02-24 22:55:39,2014-03-01 00:00:00,12.50,Ads,01234"


def test_replaced_values(spark):
    rows = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 3.0), (None, None)], "k string, v double")
    assert [r.v for r in quality.replace_values(rows, "k", "v", {"a": 9.0, "b": 8.0}).collect()] == [9.0, 8.0, 3.0, None]
    assert [r.v for r in quality.replace_values(rows, "k", "v", {"a": 9.0, "b": 8.0}, only_missing=True).collect()] == [1.0, 8.0, 3.0, None]
    with pytest.raises(TypeError):
        quality.replace_values(rows, "k", "v", {"a": "nine"})


def test_borders_belong_to_the_zone_with_the_smallest_name(spark):
    square = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)]
    zones = spark.createDataFrame([("B", square), ("A", [(x + 2, y) for x, y in square]), ("0", [(0.0, 0.0), (9.0, None), (9.0, 9.0)])],
                                  "zone string, ring array<struct<lon: double, lat: double>>")
    points = [(1, 0.0, 1.0), (2, 2.0, 1.0), (3, 4.0, 2.0), (4, 2.0, 2.5), (5, 1.0, 0.0), (6, 5.0, 0.0)]
    got = geo.assign_zone(spark.createDataFrame(points, "id long, lon double, lat double"), "lon", "lat", zones).orderBy("id")
    assert [r.zone for r in got.collect()] == ["B", "A", "A", None, "B", None]
