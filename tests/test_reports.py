"""Basket rules, fraud rings, split balance, quit importances and previews against hand-made cases. All rows are made up."""

import random

import pytest

from shoplens.operators import experiments, profiling
from shoplens.plans import employees


def test_balance_check_known_table(spark):
    rows = [("e", t, lv, "same") for t, lv, n in ((0, "x", 10), (0, None, 20), (1, "x", 20), (1, None, 10)) for _ in range(n)]
    df = spark.createDataFrame(rows, "experiment string, test int, country string, browser string")
    got = {r.dimension: r for r in experiments.balance_check(df, "experiment", "test", ["country", "browser"]).collect()}
    c, b = got["country"], got["browser"]
    assert (c.users, c.levels, c.df, c.balanced) == (60, 2, 1, False)
    assert c.chi2 == pytest.approx(20 / 3) and c.p_value == pytest.approx(0.00982327, abs=1e-7)
    assert (b.levels, b.df, b.chi2, b.p_value, b.balanced) == (1, 0, None, None, None)


def test_preview_orders_keys_by_value(spark):
    df = spark.createDataFrame([(i, None) for i in (10, 9, 2, 1, 33, 4, 7)], "id int, note string")
    got = [(r.side, r.position, r.row_key) for r in profiling.preview(df, ["id"], "t", 3).collect()]
    assert sorted(got) == [("first", 1, "1"), ("first", 2, "2"), ("first", 3, "4"), ("last", 1, "33"), ("last", 2, "10"), ("last", 3, "9")]
    assert "note" in profiling.preview(df, ["id"], "t").first().row_text


def test_deciding_column_ranks_first_for_quits(spark, tmp_path):
    rows = [(i, i % 3, "ab"[i % 2], i % 20, 1000.0 * (i * 7 % 90), i % 3 == 1) for i in range(600)]  # company 1 loses everyone
    spark.createDataFrame(rows, "employee_id long, company_id int, dept string, seniority int, salary double, gone boolean").selectExpr(
        "employee_id", "company_id", "dept", "seniority", "salary", "DATE'2012-01-02' AS join_date",
        "IF(gone, DATE'2013-01-02', NULL) AS quit_date").write.parquet(str(tmp_path / "employees.parquet"))
    got = {r.feature: (r.importance, r.rank) for r in employees.employee_quit_importance(spark, str(tmp_path)).collect()}
    assert got["company_id"][1] == 1 and set(got) == {"company_id", "dept", "seniority", "salary"}
    assert sum(v for v, _ in got.values()) == pytest.approx(1)
