import pytest

from shoplens.operators import experiments


def test_welch_known_values(spark):
    # control 1..5, treatment 2, 4, ..., 12
    rows = [(0, float(v)) for v in [1, 2, 3, 4, 5]] + [(1, float(v)) for v in [2, 4, 6, 8, 10, 12]]
    df = spark.createDataFrame(rows, "test int, v double")
    r = experiments.welch_test(df, "v", "test").collect()[0]
    assert r["t"] == pytest.approx(-2.376354, abs=1e-6)
    assert r["df"] == pytest.approx(6.972256, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.049284, abs=1e-6)
    assert r["ci_low"] == pytest.approx(-7.983469, abs=1e-6)
    assert r["ci_high"] == pytest.approx(-0.016531, abs=1e-6)


def test_welch_nulls_for_small_arms_and_zero_se(spark):
    rows = [("a", 0, 1.0), ("a", 1, 2.0), ("a", 1, 3.0), ("b", 0, 1.0), ("b", 0, 1.0), ("b", 1, 1.0),
            ("b", 1, 1.0), ("c", 0, None), ("c", 1, 5.0)]
    df = spark.createDataFrame(rows, "g string, test int, v double")
    out = {r["g"]: r for r in experiments.welch_test(df, "v", "test", ["g"]).collect()}
    assert out["a"]["t"] is None and out["a"]["p_value"] is None
    assert out["b"]["t"] is None and out["b"]["diff"] == 0.0
    assert out["c"]["n_control"] == 0 and out["c"]["mean_control"] is None


def test_segments_keep_null_level_and_all_row(spark):
    from shoplens.operators import segments
    df = spark.createDataFrame([("x", 1), ("x", 0), (None, 1)], "k string, f int")
    out = {(r["dimension"], r["level"]): r for r in segments.segment_rates(df, "f", ["k"]).collect()}
    assert out[("all", "all")]["rows"] == 3 and out[("all", "all")]["hits"] == 2
    assert out[("k", None)]["rate"] == 1.0
    assert out[("k", "x")]["rate"] == 0.5
