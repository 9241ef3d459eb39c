"""Small exact cases for the operators, with brute-force checks where the answer is not closed-form."""

import datetime as dt
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from shoplens.functions.geo import haversine_km
from shoplens.operators import (clustering, joins, profiling,
                                sampling, timeseries)


def test_range_lookup_first_match_and_misses(spark):
    ranges = spark.createDataFrame([(10.0, 20.0, "A"), (20.0, 30.0, "B")], "lo double, hi double, c string")
    facts = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0), (4, 30.5), (5, None)], "id long, v double")
    out = {r["id"]: r["c"] for r in joins.range_lookup(facts, ranges, "v", "lo", "hi", ["c"], ["lo", "hi", "c"],
                                                       bin_width=4.0, row_id="id").collect()}
    assert out == {1: "A", 2: "A", 3: "B", 4: None, 5: None}


def test_range_lookup_equals_naive_join_with_wide_and_overlapping_ranges(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for _ in range(60):
        lo = rnd.uniform(0, 1000)
        rows.append((lo, lo + rnd.choice([0.5, 3, 40, 700]), f"r{rnd.randint(0, 9)}"))
    vals = [(i, rnd.uniform(-10, 1800)) for i in range(300)]
    ranges = spark.createDataFrame(rows, "lo double, hi double, c string")
    facts = spark.createDataFrame(vals, "id long, v double")
    got = {r["id"]: r["c"] for r in joins.range_lookup(facts, ranges, "v", "lo", "hi", ["c"], ["lo", "hi", "c"],
                                                       bin_width=2.0, row_id="id").collect()}
    for i, v in vals:
        hits = sorted((lo, hi, c) for lo, hi, c in rows if lo <= v <= hi)
        assert got[i] == (hits[0][2] if hits else None)


def test_active_count_matches_naive(spark):
    d = dt.date
    rows = [(1, d(2024, 1, 1), d(2024, 1, 2)), (1, d(2024, 1, 2), None)]
    df = spark.createDataFrame(rows, "g int, s date, e date")
    out = sorted((r["day"], r["headcount"]) for r in
                 joins.active_count(df, "s", "e", ["g"], "2024-01-01", "2024-01-03").collect())
    assert out == [(d(2024, 1, 1), 1), (d(2024, 1, 2), 2), (d(2024, 1, 3), 1)]


def test_active_count_random_matches_naive(spark):
    import random
    rnd = random.Random(3)
    base = dt.date(2020, 1, 1)
    rows = []
    for _ in range(80):
        s = base + dt.timedelta(days=rnd.randint(-10, 60))
        e = None if rnd.random() < 0.3 else s + dt.timedelta(days=rnd.randint(-3, 40))
        rows.append((rnd.randint(1, 3), s, e))
    df = spark.createDataFrame(rows, "g int, s date, e date")
    got = {(r["g"], r["day"]): r["headcount"] for r in
           joins.active_count(df, "s", "e", ["g"], "2020-01-01", "2020-02-15").collect()}
    want = {}
    day = base
    while day <= dt.date(2020, 2, 15):
        for g, s, e in rows:
            if e is not None and e < s:
                continue
            if s <= day and (e is None or day <= e):
                want[(g, day)] = want.get((g, day), 0) + 1
        day += dt.timedelta(days=1)
    assert got == want


def test_rolling_median_of_zero_to_thirteen(spark):
    df = spark.createDataFrame([("a", i, float(i)) for i in range(14)], "k string, t int, v double")
    out = [r["rolling_median"] for r in timeseries.rolling_median(df, "k", "t", "v").orderBy("t").collect()]
    assert out == [None] * 5 + [4.5, 5.5, 6.5, 7.5, 8.5] + [None] * 4


def test_acf_known_values(spark):
    s = spark.createDataFrame([("a", i, float(v)) for i, v in enumerate([1, 2, 3, 4, 5])], "ad string, t int, y double")
    out = {r["lag"]: r["acf"] for r in timeseries.acf(s, "ad", "t").collect()}
    assert out[1] == pytest.approx(0.4)
    assert out[2] == pytest.approx(-0.1)
    assert max(out) == 4


def test_pacf_first_lag_equals_scaled_acf(spark):
    import numpy as np
    rng = np.random.default_rng(1)
    y = np.zeros(300)
    for t in range(2, 300):
        y[t] = 0.6 * y[t - 1] - 0.2 * y[t - 2] + rng.normal()
    s = spark.createDataFrame([("a", i, float(v)) for i, v in enumerate(y)], "ad string, t int, y double")
    p = {r["lag"]: r["pacf"] for r in timeseries.pacf(s, "ad", "t", 10).collect()}
    d = y - y.mean()
    r1 = (d[:-1] * d[1:]).sum() / 299 / ((d * d).sum() / 300)
    assert p[1] == pytest.approx(r1, rel=1e-9)
    assert abs(p[2] + 0.2) < 0.12 and abs(p[5]) < 0.15


def test_forecast_recovers_planted_ar2(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    y = np.zeros(600)
    for t in range(2, 600):
        y[t] = 0.5 * y[t - 1] - 0.3 * y[t - 2] + rng.normal(scale=0.1)
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(600)]
    s = spark.createDataFrame([("a", d, float(v)) for d, v in zip(days, y)], "ad string, date date, y double")
    out = timeseries.forecast(s, "ad", "date", 5, 1, 24).collect()
    assert len(out) == 24 and all(r["status"] == "ok" for r in out)
    ar = out[0]["ar"]
    assert abs(ar[0] - 0.5) < 0.1 and abs(ar[1] + 0.3) < 0.1
    assert all(math.isfinite(r["log_forecast"]) for r in out)
    assert out[0]["forecast_date"] == dt.date(2021, 8, 23)


def test_forecast_short_series_fails_but_keeps_rows(spark):
    s = spark.createDataFrame([("a", dt.date(2020, 1, i), 1.0) for i in range(1, 11)], "ad string, date date, y double")
    out = timeseries.forecast(s, "ad", "date").collect()
    assert len(out) == 24 and {r["status"] for r in out} == {"failed"} and all(r["log_forecast"] is None for r in out)


def test_trend_slope_one_up(spark):
    df = spark.createDataFrame([("a", float(i), float(i)) for i in range(14)], "k string, x double, y double")
    r = timeseries.trend(df, "k", "x", "y").collect()[0]
    assert r["slope"] == pytest.approx(1.0) and r["direction"] == "up"


def test_localize_crosses_year(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 3, 0), "America/Los_Angeles")], "t timestamp_ntz, z string")
    from shoplens.functions.calendar import localize
    assert df.select(localize("t", "z").alias("l")).collect()[0]["l"] == dt.datetime(2023, 12, 31, 19, 0)


def test_haversine_known_distances(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0), (None, 0.0, 0.0, 1.0)],
                               "a double, b double, c double, d double")
    out = [r["k"] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("k")).collect()]
    assert out[0] == pytest.approx(111.194927, abs=1e-6)
    assert out[1] == pytest.approx(20015.086796, abs=1e-6)
    assert out[2] is None


def test_flag_membership_never_multiplies_rows(spark):
    sent = spark.createDataFrame([(1,), (2,), (3,)], "email_id long")
    opened = spark.createDataFrame([(1,), (1,), (9,)], "email_id long")
    out = sorted((r["email_id"], r["opened"]) for r in joins.flag_membership(sent, "email_id", {"opened": opened}).collect())
    assert out == [(1, 1), (2, 0), (3, 0)]


def test_kmeans_for_several_k_reads_rows_once_a_round(spark, monkeypatch):
    random = np.random.default_rng(5)
    x = np.concatenate([random.normal(at, 0.1, (100, 2)) for at in ((0, 0), (0, 5), (5, 0), (9, 9))])
    df = spark.createDataFrame([(v.tolist(),) for v in x], "f array<double>").select(array_to_vector("f").alias("features")).cache()
    reads, fits, sums, fit = [], [], clustering._cluster_sums, clustering.fit_kmeans
    monkeypatch.setattr(clustering, "_cluster_sums", lambda rows, centers: reads.append(len(centers)) or sums(rows, centers))
    monkeypatch.setattr(clustering, "fit_kmeans", lambda *a, **b: fits.append(1) or fit(*a, **b))
    found = clustering.fit_kmeans_for_each(df, [2, 3, 4])
    assert len(fits) == 1 and reads[1] == 3
    for k, (centers, cost) in found.items():
        gap = ((x[:, None] - centers) ** 2).sum(2)
        assert len(centers) == k and cost == pytest.approx(gap.min(1).sum())
        assert np.allclose(centers, [x[gap.argmin(1) == j].mean(0) for j in range(k)], atol=1e-5)
    assert found[4][1] < 12  # the four groups, each within itself
    assert df.select(vector_to_array("features").alias("f")).select(clustering.nearest_center("f", found[4][0])).distinct().count() == 4


def test_dbscan_known_case_and_noise(spark):
    pts = [(1, 0.0), (2, 1.0), (3, 2.0), (4, 10.0), (5, 11.0), (6, 50.0)]
    df = spark.createDataFrame([(i, x, 0.0) for i, x in pts], "id long, x double, y double")
    out = {r["id"]: r["cluster"] for r in clustering.dbscan_labels(df, "id", "x", "y", 1.4, 2).collect()}
    assert out == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: -1}


def _brute_dbscan(pts, eps, m):
    """Plain DBSCAN over all pairs: (labels by id, core ids); clusters named by their smallest core id."""
    ids = [p[0] for p in pts]
    nb = {i: [j for j, x2, y2 in pts if (x - x2) ** 2 + (y - y2) ** 2 <= eps * eps * (1 + 1e-12)] for i, x, y in pts}
    core = {i for i in ids if len(nb[i]) >= m}
    comp = {}
    for c in sorted(core):
        if c in comp:
            continue
        stack, seen = [c], {c}
        while stack:
            u = stack.pop()
            for v in nb[u]:
                if v in core and v not in seen:
                    seen.add(v)
                    stack.append(v)
        for u in seen:
            comp[u] = min(seen)
    labels = {}
    for i in ids:
        if i in core:
            labels[i] = comp[i]
        else:
            near = [comp[j] for j in nb[i] if j in core]
            labels[i] = min(near) if near else -1
    return labels, core


def test_dbscan_sweep_matches_brute_force(spark):
    import random
    rnd = random.Random(5)
    pts = []
    for i in range(160):  # a few dense blobs, a chain and scattered points
        if i < 60:
            cx, cy = (0.0, 0.0) if i % 2 else (0.5, 0.2)
            pts.append((i + 1, cx + rnd.gauss(0, 0.03), cy + rnd.gauss(0, 0.03)))
        elif i < 100:
            pts.append((i + 1, 1.0 + 0.02 * (i - 60), 1.0))
        else:
            pts.append((i + 1, rnd.uniform(-1, 2), rnd.uniform(-1, 2)))
    pts.append((500, pts[0][1], pts[0][2]))  # an exact repeat of a location
    df = spark.createDataFrame(pts, "id long, x double, y double")
    eps_values, min_points = [0.01, 0.03, 0.05, 0.2], [2, 3, 5, 8]
    got = {(r["eps"], r["min_points"]): (r["n_clusters"], r["n_noise"], r["n_core"])
           for r in clustering.dbscan_summary(df, "id", "x", "y", eps_values, min_points).collect()}
    for e in eps_values:
        for m in min_points:
            labels, core = _brute_dbscan(pts, e, m)
            want = (len({labels[c] for c in core}), sum(1 for v in labels.values() if v == -1), len(core))
            assert got[(e, m)] == want, (e, m)
    lab = {r["id"]: r["cluster"] for r in clustering.dbscan_labels(df, "id", "x", "y", 0.05, 3).collect()}
    assert lab == _brute_dbscan(pts, 0.05, 3)[0]


def test_dbscan_compares_few_points_of_crowded_cells(monkeypatch):
    rnd = np.random.default_rng(3)
    n = 20_000  # all within one radius of each other, but for a second crowd next to them and two points on their own
    x = np.concatenate([rnd.uniform(0, 0.7, n), rnd.uniform(1.5, 2.1, n), [0.71, 9.0]])
    y = np.concatenate([rnd.uniform(0, 0.7, 2 * n), [0.71, 9.0]])
    tile = pd.DataFrame({"e": 0, "tx": 0, "ty": 0, "x": x, "y": y, "w": 1, "loc_id": np.arange(len(x))})
    compared, pairs = [], clustering._pairs
    monkeypatch.setattr(clustering, "_pairs", lambda *a: (compared.append(len(p[0])) or p for p in pairs(*a)))
    out = clustering._tile_density(tile, [1.0], 20, True)
    assert sum(compared) < 10 * len(x)  # all pairs would be 800 million
    assert out[out["kind"] == 0].set_index("other")["count"].loc[[0, n, 2 * n, 2 * n + 1]].tolist() == [20, 20, 20, 1]
    assert len(out[(out["kind"] == 1) & (out["count"] == 20)]) >= 2


def test_crowded_cells_link_by_points_other_than_the_outermost():
    side = 1 / math.sqrt(2)
    left, right = [(0.69, 0.02)] * 10 + [(0.6, 0.69)] * 10, [(2 * side + 0.01, 0.7)] * 10 + [(2 * side + 0.2, 0.01)] * 10
    x, y = np.array(left + right).T
    tile = pd.DataFrame({"e": 0, "tx": 0, "ty": 0, "x": x, "y": y, "w": 1, "loc_id": np.arange(len(x))})
    for eps2, near in ((1.0, True), (0.5, False)):
        assert clustering._touching(np.array(left), np.array(right), eps2) is near
    out = clustering._tile_density(tile, [1.0], 20, True)
    assert out[out["kind"] == 1]["count"].tolist() == [20]


def test_forest_links_equal_kruskal_across_regions(spark):
    import random
    rnd = random.Random(8)
    side = 24  # cells of a grid that small regions cut into many pieces

    def cell(i):
        return (i // side + 1000) << 31 | (i % side + 1000)

    edges = [(1.0, i, i + step, rnd.randrange(1, 9)) for i in range(side * side) for step in (1, side, side + 1)
             if i + step < side * side and (i % side < side - 1 or step == side) and rnd.random() < 0.6]
    root, want = list(range(side * side)), {}
    for _, a, b, s in sorted(edges, key=lambda e: -e[3]):
        while root[a] != a:
            a = root[a]
        while root[b] != b:
            b = root[b]
        if a != b:
            root[a] = b
            want[s] = want.get(s, 0) + 1
    df = spark.createDataFrame([(e, cell(a), cell(b), s) for e, a, b, s in edges], "eps double, a long, b long, strength long")
    got = {r["strength"]: r["links"] for r in clustering.forest_links(df, shifts=(1, 3, 31)).collect()}
    assert got == want


def test_connected_components_long_chain_and_keys(spark):
    chain = [(1, i, i + 1) for i in range(1, 200)] + [(2, 7, 3), (2, 3, 9), (2, 20, 21)]
    edges = spark.createDataFrame(chain, "g int, a long, b long")
    nodes = spark.createDataFrame([(1, i) for i in range(1, 201)] + [(2, n) for n in (3, 7, 9, 20, 21, 40)],
                                  "g int, node long")
    got = {(r["g"], r["node"]): r["label"]
           for r in clustering.connected_components(nodes, edges, key=["g"]).collect()}
    assert all(got[(1, i)] == 1 for i in range(1, 201))
    assert [got[(2, n)] for n in (3, 7, 9, 20, 21, 40)] == [3, 3, 3, 20, 20, 40]


def test_connected_components_stay_plannable(spark, capsys):
    order = np.random.default_rng(3).permutation(100).tolist()
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    found = clustering.connected_components(spark.range(100).toDF("node"), edges)
    assert found.where("label = 0").count() == 100
    capsys.readouterr()
    found.explain("cost")
    # the estimated size is that of the rows, not a product over all joins (some 10^1000 bytes)
    assert re.search(r"sizeInBytes=[0-9.]+ [KM]?i?B", capsys.readouterr().out)


def test_kth_neighbour_distance_in_crowded_places_and_across_regions(spark):
    rng = np.random.default_rng(3)
    xy = np.vstack([rng.random((700, 2)) * 1e-3, rng.integers(6, size=(200, 2)) / 10.0, [[50.0, 50.0]], np.zeros((30, 2))])
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(xy)] + [(-1, None, 1.0)], "id long, x double, y double")
    d = np.sort(np.sqrt((xy[:, 0, None] - xy[:, 0]) ** 2 + (xy[:, 1, None] - xy[:, 1]) ** 2), axis=1)
    for region_rows in (40, 100_000):
        got = {r.id: r.kd for r in clustering.kth_neighbor_distance(df, "id", "x", "y", 4, region_rows=region_rows).collect()}
        assert got == dict(enumerate(d[:, 4].tolist()))
    few = clustering.kth_neighbor_distance(df.where("id < 4"), "id", "x", "y", 4).collect()
    assert [r.kd for r in few] == [None] * 4


def test_nearest_search_measures_few_distances_of_crowded_points():
    class Counted(np.ndarray):
        squares = 0

        def __pow__(self, n):
            Counted.squares += self.size
            return super().__pow__(n)

    xy = (np.random.default_rng(4).random((20_000, 2)) * 1e-6).view(Counted)
    assert np.isfinite(clustering._nearest_squared(xy, None, xy, 5)).all()
    assert 0 < Counted.squares < 1000 * len(xy)


def test_smallest_by_hash_is_exact(spark):
    from shoplens.functions.hashing import seeded_hash
    df = spark.range(5000).withColumnRenamed("id", "k")
    got = {r["k"] for r in sampling.smallest_by_hash(df, "k", 123).collect()}
    want = {r["k"] for r in df.withColumn("h", seeded_hash("k")).orderBy("h", "k").limit(123).collect()}
    assert got == want


def test_seeded_hash_portable_value(spark):
    from shoplens.functions.hashing import seeded_hash
    v = spark.range(1).select(seeded_hash(F.lit(7)).alias("h")).collect()[0]["h"]
    assert v == 1772634599


def test_correlation_null_for_constant_column(spark):
    from shoplens.operators.profiling import correlation_matrix
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, 3.0), (3.0, 5.0, None)], "a double, b double, c double")
    out = {(r["col_a"], r["col_b"]): (r["n"], r["corr"]) for r in correlation_matrix(df, ["a", "b", "c"], "t").collect()}
    assert out[("a", "b")] == (3, None) and out[("b", "b")] == (3, None)
    assert out[("a", "c")][0] == 2 and out[("a", "c")][1] == pytest.approx(1.0)
    assert out[("c", "a")] == out[("a", "c")]


def test_partial_autocorrelations_equal_a_direct_solve():
    from shoplens.operators.timeseries import _durbin_levinson
    r = np.array([0.9, 0.95, 0.7, 0.8, 0.5, 0.6])  # not positive definite, as with divisor n - k
    full = np.append(1.0, r)
    direct = [np.linalg.solve([[full[abs(i - j)] for j in range(k)] for i in range(k)], r[:k])[-1] for k in range(1, 7)]
    assert np.allclose(_durbin_levinson(r), direct)


def test_encoding_keeps_every_level(spark):
    from shoplens.operators.features import fit_encoding
    df = spark.range(1500).select(F.col("id").cast("string").alias("c"))
    assert len(fit_encoding(df, [], ["c"]).levels["c"]) == 1500


def test_profile_percentiles_need_no_single_task(spark):
    df = spark.createDataFrame([(i, float(i % 3), None) for i in range(10)] + [(None, float("nan"), None)], "id long, v double, e int")
    out = profiling.profile(df, "t")
    assert "percentile" not in out._jdf.queryExecution().optimizedPlan().toString()  # it gathers a column in one task
    got = {r["column_name"]: (r["p25"], r["p50"], r["p75"]) for r in out.collect()}
    assert got == {"id": (2.25, 4.5, 6.75), "v": (0.0, 1.0, 1.75), "e": (None, None, None)}
