import datetime as dt

from pyspark.sql import functions as F


def _tables(spark, tmp_path, txns, holders):
    base = str(tmp_path)
    from shoplens.sources.tables import SCHEMAS
    spark.createDataFrame(txns, SCHEMAS["card_txns"]).write.parquet(f"{base}/card_txns.parquet")
    spark.createDataFrame(holders, SCHEMAS["cardholders"]).write.parquet(f"{base}/cardholders.parquet")
    return base


def test_first_breach_once_per_month_after_refund(spark, tmp_path):
    from shoplens.plans import cards
    t = dt.datetime
    # made-up card activity: 60, 40, 1, then a refund of 50 and a new passing day
    txns = [(1, 7, t(2024, 3, 1, 10), 60.0, None, None, t(2024, 3, 1, 10)),
            (2, 7, t(2024, 3, 2, 10), 40.0, None, None, t(2024, 3, 2, 10)),
            (3, 7, t(2024, 3, 3, 10), 1.0, None, None, t(2024, 3, 3, 10)),
            (4, 7, t(2024, 3, 4, 10), -50.0, None, None, t(2024, 3, 4, 10)),
            (5, 7, t(2024, 3, 5, 10), 60.0, None, None, t(2024, 3, 5, 10)),
            (5, 7, t(2024, 3, 5, 10), 60.0, None, None, t(2024, 3, 5, 10))]
    base = _tables(spark, tmp_path, txns, [(7, "X", "CA", "01234", 100)])
    out = cards.first_limit_breach(spark, base).collect()
    assert [(r["breach_date"], float(r["month_to_date"])) for r in out] == [(dt.date(2024, 3, 3), 101.0)]
    lists = cards.daily_breach_lists(spark, base).collect()
    assert [(r["breach_date"], r["cards"], r["n_cards"]) for r in lists] == [(dt.date(2024, 3, 3), [7], 1)]


def test_months_keyed_by_year(spark, tmp_path):
    from shoplens.plans import cards
    t = dt.datetime
    txns = [(1, 7, t(2023, 1, 5), 60.0, None, None, t(2023, 1, 5)), (2, 7, t(2024, 1, 5), 60.0, None, None, t(2024, 1, 5))]
    base = _tables(spark, tmp_path, txns, [(7, "X", "CA", "01234", 100)])
    r = cards.cards_never_over_limit(spark, base).collect()[0]
    assert (r["months_active"], r["months_over"], r["never_over"]) == (2, 0, True)


def test_materialize_reuses_completed_write(spark, tmp_path):
    from shoplens.sources.files import materialize
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    p = str(tmp_path / "m")
    assert materialize(spark, p, build).count() == 3
    assert materialize(spark, p, build).count() == 3
    assert len(calls) == 1


def test_point_in_polygon_zone(spark):
    from shoplens.operators.geo import assign_zone
    zones = spark.createDataFrame([("Z", [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)])],
                                  "zone string, ring array<struct<lon: double, lat: double>>")
    pts = spark.createDataFrame([(1, 1.0, 1.0), (2, 3.0, 1.0), (3, None, None)], "id long, lon double, lat double")
    out = {r["id"]: r["zone"] for r in assign_zone(pts, "lon", "lat", zones).collect()}
    assert out == {1: "Z", 2: None, 3: None}


def test_impossible_travel_across_days_and_at_the_same_moment(spark):
    from shoplens.plans import cards
    rows = [(1, 7, "2015-07-01 10:00:00", 10.0, 50.0), (2, 7, "2015-07-01 10:00:00", 10.0, 52.0),  # same moment, 222 km apart
            (3, 7, "2015-07-01 11:00:00", None, 10.0), (4, 7, "2015-07-01 12:00:00", 999.0, 10.0),  # nowhere
            (5, 7, "2015-07-04 00:00:00", 10.0, 52.5), (6, 7, "2015-07-04 23:59:00", 10.0, 52.5),
            (7, 7, "2015-07-06 00:00:00", 100.0, 0.0),  # far, but a day later
            (8, 8, "2015-07-01 23:59:00", 0.0, 0.0), (9, 8, "2015-07-02 00:29:00", 5.0, 0.0)]  # 556 km in half an hour
    txns = spark.createDataFrame(rows, "txn_id long, credit_card long, date string, Long double, Lat double") \
        .withColumn("date", F.col("date").cast("timestamp_ntz"))
    got = {r.txn_id: (r.previous_txn_id, round(r.distance_km), r.hours, r.speed_kmh and round(r.speed_kmh))
           for r in cards.impossible_travel(txns).collect()}
    assert got == {2: (1, 222, 0.0, None), 9: (8, 556, 0.5, 1112)}
