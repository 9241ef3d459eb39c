"""Card spending: clean loads, enrichment, monthly limit monitoring, spend calendars and samples.

Money is summed as DECIMAL(18,2): exact, so totals do not depend on the
order in which partitions are combined. Transactions are aggregated per
card and period before any join with cardholders, so a card holding a large
share of all rows is combined map-side and the join sees one row per card
and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import bands
from ..functions.calendar import elapsed_hours, localize
from ..functions.geo import haversine_km
from ..operators import distributions, geo, quality, sampling
from ..sources.files import materialize, write_table
from ..sources.tables import read_table, read_unique
from .common import derived_path, output_path

MONEY = "decimal(18,2)"


def _money(col) -> F.Column:
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def unique_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_unique(spark, base_dir, "card_txns")


def card_txns_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated, deduplicated transactions; invalid rows quarantined with a reason.

    Invalid: missing time, missing or non-finite amount, missing card, or a
    card with no cardholder row. Refunds (negative amounts) are valid.
    """
    txns = read_table(spark, base_dir, "card_txns")
    holders = read_table(spark, base_dir, "cardholders").select("credit_card").distinct() \
        .withColumn("_known", F.lit(True))
    x = txns.join(holders, "credit_card", "left")
    amt = F.col("transaction_dollar_amount")
    rules = [
        ("null_date", F.col("date").isNull()),
        ("bad_amount", amt.isNull() | F.isnan(amt) | (F.abs(amt) == float("inf"))),
        ("null_card", F.col("credit_card").isNull()),
        ("unknown_card", F.col("_known").isNull()),
    ]
    x = x.select(*txns.columns, "_known")
    out = quality.clean_and_quarantine(spark, x, rules, ["txn_id"],
                                       output_path(spark, base_dir, "clean", "card_txns"))
    return out.select(*txns.columns)


def enrich_txns(txns: DataFrame, holders: DataFrame) -> DataFrame:
    """Transactions left-joined to their cardholder, with UTC calendar fields."""
    d = F.col("date")
    return txns.join(holders, "credit_card", "left").select(
        "txn_id", "credit_card", "date", "transaction_dollar_amount", "Long", "Lat",
        "city", "state", "zipcode", "credit_card_limit",
        F.to_date(d).alias("txn_date"), F.year(d).alias("year"), F.month(d).alias("month"),
        F.hour(d).alias("hour"), F.dayofyear(d).alias("day_of_year"), F.weekday(d).alias("weekday"))


def card_txn_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each unique transaction with its cardholder and calendar fields, written once and reused."""
    def build() -> DataFrame:
        return enrich_txns(unique_txns(spark, base_dir), read_table(spark, base_dir, "cardholders"))

    return materialize(spark, derived_path(spark, base_dir, "card_txn_enrichment", ["card_txns", "cardholders"]), build)


def card_spend_anomalies(spark: SparkSession, base_dir: str, threshold: float = 3.5) -> DataFrame:
    """Transactions far above their card's median amount of that hour, in robust standard deviations.

    Medians are taken over counts per amount, so a card with very many transactions stays small.
    """
    amount = F.col("transaction_dollar_amount")
    txns = unique_txns(spark, base_dir).where(amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) < float("inf"))) \
        .select("txn_id", "credit_card", "date", F.hour("date").alias("hour"), "transaction_dollar_amount")
    counts = txns.groupBy("credit_card", "hour", "transaction_dollar_amount").agg(F.count(F.lit(1)).alias("n"))
    typical = counts.groupBy("credit_card", "hour").agg(F.percentile(amount, 0.5, F.col("n")).alias("typical_amount"))
    spread = counts.join(typical, ["credit_card", "hour"]) \
        .groupBy("credit_card", F.abs(amount - F.col("typical_amount")).alias("_off")).agg(F.sum("n").alias("n")) \
        .groupBy("credit_card").agg(F.percentile("_off", 0.5, F.col("n")).alias("_spread")).where("_spread > 0")
    # 0.6745 scales a median absolute deviation to a standard deviation
    z = 0.6745 * (amount - F.col("typical_amount")) / F.col("_spread")
    return txns.join(typical, ["credit_card", "hour"]).join(spread, "credit_card").withColumn("robust_z", z) \
        .where(F.col("robust_z") > threshold) \
        .select("txn_id", "credit_card", "date", "hour", "transaction_dollar_amount", "typical_amount", "robust_z")


def impossible_travel(txns: DataFrame, least_km: float = 100.0, top_kmh: float = 900.0) -> DataFrame:
    """Transactions that are too far from their card's previous one for the time between.

    ``txns`` has one row per txn_id; those without a place on Earth are left out. Days are ordered by themselves
    and take over the last transaction of the card's day before, so a busy card is spread over many tasks.
    """
    here = F.struct("date", "txn_id", "Lat", "Long")
    placed = txns.where(F.col("Lat").between(-90, 90) & F.col("Long").between(-180, 180)) \
        .select("txn_id", "credit_card", "date", "Lat", "Long", F.to_date("date").alias("_day"))
    day = Window.partitionBy("credit_card", "_day").orderBy("date", "txn_id")
    earlier = placed.groupBy("credit_card", "_day").agg(F.max(here).alias("_last")).select(
        "credit_card", "_day", F.lag("_last").over(Window.partitionBy("credit_card").orderBy("_day")).alias("_earlier"))
    before = F.coalesce(F.lag(here).over(day), "_earlier")
    pairs = placed.join(earlier, ["credit_card", "_day"]).withColumn("_before", before).where("_before is not null")
    apart = pairs.select(
        "txn_id", "credit_card", "date", F.col("_before.txn_id").alias("previous_txn_id"),
        haversine_km(F.col("_before.Lat"), F.col("_before.Long"), F.col("Lat"), F.col("Long")).alias("distance_km"),
        elapsed_hours("_before.date", "date").alias("hours"))
    speed = F.when(F.col("hours") > 0, F.col("distance_km") / F.col("hours"))
    return apart.withColumn("speed_kmh", speed) \
        .where((F.col("distance_km") > least_km) & (F.col("speed_kmh").isNull() | (F.col("speed_kmh") > top_kmh)))


def card_impossible_travel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions over 100 km from the card's previous one that only more than 900 km/h could reach."""
    return impossible_travel(unique_txns(spark, base_dir))


def _holders_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cardholders").select("credit_card", "credit_card_limit")


def monthly_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    d = F.col("date")
    t = unique_txns(spark, base_dir)
    return t.groupBy("credit_card", F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.sum(_money("transaction_dollar_amount")).cast(MONEY).alias("spend"))


def monthly_limit_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend per card and calendar month (year-keyed) against the monthly limit."""
    m = monthly_spend(spark, base_dir).join(_holders_limits(spark, base_dir), "credit_card", "inner")
    return m.select("credit_card", "year", "month", "spend", "credit_card_limit",
                    (F.col("spend") > F.col("credit_card_limit")).alias("over"))


def cards_never_over_limit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months active and months over the limit per card; never_over marks the good cards."""
    m = monthly_limit_compliance(spark, base_dir)
    out = m.groupBy("credit_card").agg(F.count(F.lit(1)).alias("months_active"),
                                       F.count_if(F.col("over")).alias("months_over"))
    return out.withColumn("never_over", F.col("months_over") == 0)


def month_to_date_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily spend per card, accumulated within each calendar month.

    Days are aggregated first; the running total is a window over at most 31
    day rows per card and month.
    """
    t = unique_txns(spark, base_dir)
    daily = t.groupBy("credit_card", F.to_date("date").alias("txn_date")).agg(
        F.sum(_money("transaction_dollar_amount")).cast(MONEY).alias("day_spend"))
    daily = daily.join(_holders_limits(spark, base_dir), "credit_card", "inner")
    w = Window.partitionBy("credit_card", F.year("txn_date"), F.month("txn_date")).orderBy("txn_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = daily.withColumn("month_to_date", F.sum("day_spend").over(w).cast(MONEY))
    return out.select("credit_card", "txn_date", "day_spend", "month_to_date", "credit_card_limit",
                      (F.col("month_to_date") > F.col("credit_card_limit")).alias("above"))


def first_limit_breach(spark: SparkSession, base_dir: str) -> DataFrame:
    """First day of each card-month on which month-to-date spend passed the limit (one row per month)."""
    m = month_to_date_spend(spark, base_dir).where(F.col("above"))
    out = m.groupBy("credit_card", F.year("txn_date").alias("year"), F.month("txn_date").alias("month")).agg(
        F.min_by(F.struct("txn_date", "month_to_date"), F.col("txn_date")).alias("_f"))
    return out.select("credit_card", "year", "month", F.col("_f.txn_date").alias("breach_date"),
                      F.col("_f.month_to_date").alias("month_to_date"))


def daily_breach_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each date with a breach, the ascending list of cards that first passed their limit then."""
    b = first_limit_breach(spark, base_dir)
    out = b.groupBy("breach_date").agg(F.sort_array(F.collect_set("credit_card")).alias("cards"))
    return out.withColumn("n_cards", F.size("cards"))


def card_spend_by_day_of_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions, total and mean spend per calendar date (UTC) with its day of year."""
    t = unique_txns(spark, base_dir)
    out = t.groupBy(F.to_date("date").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.sum(_money("transaction_dollar_amount")).cast(MONEY).alias("total_spend"),
        F.avg("transaction_dollar_amount").alias("mean_amount"))
    return out.select("txn_date", F.dayofyear("txn_date").alias("day_of_year"), "n_txns",
                      "total_spend", "mean_amount")


def card_txn_sample(spark: SparkSession, base_dir: str, fraction: float = 0.05, n: int = 25000,
                    seed: int = 1234) -> DataFrame:
    """A seeded 5 % sample by id hash and an exact-size sample of the n smallest hashes."""
    t = unique_txns(spark, base_dir).select("txn_id", "credit_card", "transaction_dollar_amount")
    frac = sampling.fraction_sample(t, "txn_id", fraction, seed).withColumn("sample", F.lit("fraction"))
    exact = sampling.smallest_by_hash(t, "txn_id", n, seed).withColumn("sample", F.lit("exact"))
    return frac.unionByName(exact).select("sample", "txn_id", "credit_card", "transaction_dollar_amount")


# Zip codes that the table of places lacks or whose zone its areas don't tell
MISSING_PLACES = {"home_lat": {"60290": 41.881}, "home_lon": {"60290": -87.6247}}
KNOWN_ZONES = {"94101": "America/Los_Angeles", "96801": "Pacific/Honolulu"}


def zone_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlines of the time zones: zone and ring (lon, lat)."""
    corner = F.transform("ring", lambda p: F.struct(p["Long"].alias("lon"), p["Lat"].alias("lat")))
    return read_table(spark, base_dir, "zone_areas").select("zone", corner.alias("ring"))


def card_homes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each card with its holder's zip code, the place of that zip code and its time zone; null where unknown."""
    homes = read_table(spark, base_dir, "cardholders").select("credit_card", "zipcode", "state").dropDuplicates(["credit_card"])
    homes = geo.geocode(homes, read_table(spark, base_dir, "zip_places"))
    for column, values in MISSING_PLACES.items():
        homes = quality.replace_values(homes, "zipcode", column, values, only_missing=True)
    homes = geo.assign_zone(homes, "home_lon", "home_lat", zone_rings(spark, base_dir))
    return quality.replace_values(homes, "zipcode", "zone", KNOWN_ZONES)


def _km_from_home() -> F.Column:
    return haversine_km(F.col("Lat"), F.col("Long"), F.col("home_lat"), F.col("home_lon"))


def txn_distance_from_home(spark: SparkSession, base_dir: str) -> DataFrame:
    """Great-circle km from each transaction to its cardholder's home zip code, with bands."""
    km, (cuts, labels) = _km_from_home(), bands.DISTANCE_KM
    return unique_txns(spark, base_dir).join(card_homes(spark, base_dir), "credit_card", "left").select(
        "txn_id", "credit_card", "zipcode", km.alias("distance_km"), bands.bucketize(km, cuts, labels).alias("distance_band"))


def txn_local_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The time zone that each transaction took place in, and its wall-clock time there."""
    placed = geo.assign_zone(unique_txns(spark, base_dir).select("txn_id", "date", "Long", "Lat"), "Long", "Lat", zone_rings(spark, base_dir))
    local = localize("date", "zone")
    return placed.select("txn_id", "date", "zone", local.alias("local_time"), F.hour(local).alias("local_hour"))


def spend_density_by_hour(spark: SparkSession, base_dir: str, points: int = 64, fine_bins: int = 1024) -> DataFrame:
    """Gaussian kernel density of amounts per UTC hour of day, on a grid cut at each hour's range."""
    t = unique_txns(spark, base_dir).select(F.hour("date").alias("hour"), "transaction_dollar_amount")
    return distributions.group_density(t, "transaction_dollar_amount", ["hour"], points, fine_bins)


# ---- clustering ----------------------------------------------------------------

KMEANS_FEATURES = ["transaction_dollar_amount", "hour", "Long", "Lat"]
DBSCAN_EPS = 0.05  # degrees
DBSCAN_MIN_POINTS = 20


def located_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique transactions with coordinates."""
    return read_unique(spark, base_dir, "card_txns", F.col("Long").isNotNull() & F.col("Lat").isNotNull())


def kmeans_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """txn_id and a vector of amount, UTC hour, longitude and latitude, each z-scored over the input."""
    from ..operators.features import fit_encoding
    t = located_txns(spark, base_dir).withColumn("hour", F.hour("date"))
    enc = fit_encoding(t, KMEANS_FEATURES, [])
    return enc.transform(t, ["txn_id"]).cache()


def txn_kmeans_clusters(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 1234) -> DataFrame:
    """k-means cluster (0..k-1) of every located transaction on standardized amount, hour and coordinates."""
    from ..operators import clustering
    x = kmeans_input(spark, base_dir)
    m = clustering.fit_kmeans(x, k, seed)
    return m.transform(x).select("txn_id", F.col("prediction").cast("int").alias("cluster"))


def clustered_card_txns(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """The k-means clusters' transactions with their distance from home and the hour at home, to interpret them.

    Written as a table, next to tables of joint counts per cluster: distance and amount, local hour and
    amount, distance and local hour.
    """
    local = localize("date", "zone")
    rows = unique_txns(spark, base_dir).join(txn_kmeans_clusters(spark, base_dir, k), "txn_id") \
        .join(card_homes(spark, base_dir), "credit_card", "left").select(
            "txn_id", "credit_card", "transaction_dollar_amount", "cluster", _km_from_home().alias("distance_km"), "zone",
            local.alias("local_time"), F.hour(local).alias("local_hour"))
    out = output_path(spark, base_dir, "clustered_card_txns")
    write_table(rows, f"{out}/txns")
    rows = spark.read.parquet(f"{out}/txns")
    for x, y in (("distance_km", "transaction_dollar_amount"), ("local_hour", "transaction_dollar_amount"), ("distance_km", "local_hour")):
        write_table(distributions.joint_counts(rows, x, y, by=["cluster"]), f"{out}/{x}-{y}")
    return rows


def kmeans_silhouette_sweep(spark: SparkSession, base_dir: str, ks=range(2, 8), seed: int = 1234,
                            sample_rows: int = 20000) -> DataFrame:
    """Within-cluster sum of squares and mean Euclidean silhouette of k-means for each k.

    Silhouettes are computed exactly on a seeded sample of ``sample_rows``
    transactions (all of them when fewer), against the sample's own points;
    all k share each block's distance matrix.
    """
    from pyspark.ml.functions import vector_to_array

    from ..operators import clustering, neighbors, sampling
    x = kmeans_input(spark, base_dir)
    fits = clustering.fit_kmeans_for_each(x, ks, seed)
    sample = sampling.smallest_by_hash(x, "txn_id", sample_rows, seed)
    cols = [f"k{k}" for k in fits]
    labelled = sample.select("txn_id", vector_to_array("features").alias("_f")) \
        .select("txn_id", "_f", *[clustering.nearest_center("_f", c).alias(f"k{k}") for k, (c, _) in fits.items()]).cache()
    sil = neighbors.silhouette(labelled, "txn_id", "_f", cols)
    means = sil.groupBy("labeling").agg(F.avg("silhouette").alias("silhouette"))
    wss = spark.createDataFrame([(i, k, cost) for i, (k, (_, cost)) in enumerate(fits.items())],
                                "labeling int, k int, within_ss double")
    return wss.join(means, "labeling").select("k", "within_ss", "silhouette")


def txn_silhouette(spark: SparkSession, base_dir: str, day: str = "2016-01-15") -> DataFrame:
    """Exact Euclidean silhouette of one day's transaction locations, clustered by cardholder state."""
    from ..operators import neighbors, ranking
    t = located_txns(spark, base_dir).where(F.to_date("date") == F.to_date(F.lit(day)))
    h = read_table(spark, base_dir, "cardholders").select("credit_card", F.col("state").alias("cluster"))
    pts = t.join(h, "credit_card").where(F.col("cluster").isNotNull()) \
        .select("txn_id", "cluster", F.array("Long", "Lat").alias("_f"))
    sil = neighbors.silhouette(pts, "txn_id", "_f", ["cluster"]).select("txn_id", "cluster", "silhouette")
    ranked = ranking.global_rank(sil, [F.col("silhouette").desc(), F.col("txn_id").asc()], "rank_in_cluster",
                                 partition_by=["cluster"])
    mean = sil.select(F.avg("silhouette")).scalar()
    return ranked.select("txn_id", "cluster", "silhouette", "rank_in_cluster", mean.alias("mean_silhouette"))


def txn_dbscan(spark: SparkSession, base_dir: str, eps: float = DBSCAN_EPS,
               min_points: int = DBSCAN_MIN_POINTS) -> DataFrame:
    """Density clusters of transaction locations (noise -1), core flags and the number of clusters."""
    from ..operators import clustering
    lab = clustering.dbscan_labels(located_txns(spark, base_dir), "txn_id", "Long", "Lat", eps, min_points).cache()
    n = lab.where(F.col("is_core")).select(F.countDistinct("cluster")).scalar()
    return lab.withColumn("n_clusters", n)


def dbscan_k_distance(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Distance from each location to its k-th nearest other point, with its ascending position."""
    from ..operators import clustering, ranking
    kd = clustering.kth_neighbor_distance(located_txns(spark, base_dir), "txn_id", "Long", "Lat", k)
    kd = kd.withColumnRenamed("kd", "k_distance")
    return ranking.global_rank(kd, [F.col("k_distance").asc_nulls_last(), F.col("txn_id").asc()], "position") \
        .select("txn_id", "k_distance", F.col("position").cast("long").alias("position"))


DBSCAN_SWEEP_EPS = [i / 100 for i in range(1, 26)]  # 0.01 .. 0.25 from integers
DBSCAN_SWEEP_MIN_POINTS = list(range(3, 21))


def dbscan_sweep(spark: SparkSession, base_dir: str, eps_values=None, min_points=None) -> DataFrame:
    """Clusters, noise points and core points for every radius and minimum-points setting."""
    from ..operators import clustering
    pts = located_txns(spark, base_dir).select("txn_id", "Long", "Lat").cache()
    return clustering.dbscan_summary(pts, "txn_id", "Long", "Lat", list(eps_values or DBSCAN_SWEEP_EPS),
                                     list(min_points or DBSCAN_SWEEP_MIN_POINTS))


# ---- reference SQL (DuckDB, source tables registered as views) ----------------

MONTHLY_LIMIT_COMPLIANCE_SQL = """
WITH t AS (SELECT DISTINCT * FROM card_txns),
m AS (SELECT credit_card, year(date) AS y, month(date) AS mo,
             CAST(sum(CAST(transaction_dollar_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS spend
      FROM t GROUP BY ALL)
SELECT m.credit_card, CAST(y AS INTEGER) AS year, CAST(mo AS INTEGER) AS month, spend, h.credit_card_limit,
       spend > h.credit_card_limit AS "over"
FROM m JOIN cardholders h USING (credit_card)
"""

CARDS_NEVER_OVER_LIMIT_SQL = f"""
WITH m AS ({MONTHLY_LIMIT_COMPLIANCE_SQL})
SELECT credit_card, count(*)::BIGINT AS months_active, count_if("over")::BIGINT AS months_over,
       count_if("over") = 0 AS never_over
FROM m GROUP BY credit_card
"""

MONTH_TO_DATE_SPEND_SQL = """
WITH t AS (SELECT DISTINCT * FROM card_txns),
d AS (SELECT credit_card, CAST(date AS DATE) AS txn_date,
             CAST(sum(CAST(transaction_dollar_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS day_spend
      FROM t GROUP BY ALL),
j AS (SELECT d.*, h.credit_card_limit FROM d JOIN cardholders h USING (credit_card)),
w AS (SELECT *, CAST(sum(day_spend) OVER (PARTITION BY credit_card, year(txn_date), month(txn_date) ORDER BY txn_date
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS month_to_date
      FROM j)
SELECT credit_card, txn_date, day_spend, month_to_date, credit_card_limit, month_to_date > credit_card_limit AS above FROM w
"""

FIRST_LIMIT_BREACH_SQL = f"""
WITH m AS ({MONTH_TO_DATE_SPEND_SQL})
SELECT credit_card, CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month,
       min(txn_date) AS breach_date, arg_min(month_to_date, txn_date) AS month_to_date
FROM m WHERE above GROUP BY ALL
"""

DAILY_BREACH_LISTS_SQL = f"""
WITH b AS ({FIRST_LIMIT_BREACH_SQL})
SELECT breach_date, list_sort(list_distinct(list(credit_card))) AS cards,
       CAST(len(list_distinct(list(credit_card))) AS INTEGER) AS n_cards
FROM b GROUP BY breach_date
"""

CARD_SPEND_BY_DAY_OF_YEAR_SQL = """
WITH t AS (SELECT DISTINCT * FROM card_txns)
SELECT CAST(date AS DATE) AS txn_date, CAST(dayofyear(CAST(date AS DATE)) AS INTEGER) AS day_of_year,
       count(*)::BIGINT AS n_txns, CAST(sum(CAST(transaction_dollar_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_spend,
       avg(transaction_dollar_amount) AS mean_amount
FROM t GROUP BY 1
"""

CARD_TXN_ENRICHMENT_SQL = """
WITH t AS (SELECT DISTINCT * FROM card_txns)
SELECT t.txn_id, t.credit_card, t.date, t.transaction_dollar_amount, t.Long, t.Lat, h.city, h.state, h.zipcode,
       h.credit_card_limit, CAST(t.date AS DATE) AS txn_date, CAST(year(t.date) AS INTEGER) AS year,
       CAST(month(t.date) AS INTEGER) AS month, CAST(hour(t.date) AS INTEGER) AS hour,
       CAST(dayofyear(t.date) AS INTEGER) AS day_of_year, CAST(isodow(t.date) - 1 AS INTEGER) AS weekday
FROM t LEFT JOIN cardholders h USING (credit_card)
"""

CARD_TXN_SAMPLE_SQL = """
WITH t AS (SELECT DISTINCT txn_id, credit_card, transaction_dollar_amount FROM card_txns),
h AS (SELECT *, ('0x' || substr(md5('1234:' || CAST(txn_id AS VARCHAR)), 1, 8))::BIGINT AS hv FROM t)
SELECT 'fraction' AS sample, txn_id, credit_card, transaction_dollar_amount FROM h WHERE hv < 0.05 * 4294967296
UNION ALL
SELECT 'exact', txn_id, credit_card, transaction_dollar_amount FROM (SELECT * FROM h ORDER BY hv, txn_id LIMIT 25000)
"""

CARD_SPEND_ANOMALIES_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) txn_id, credit_card, date, CAST(hour(date) AS INTEGER) AS hour, transaction_dollar_amount
           FROM card_txns WHERE isfinite(transaction_dollar_amount)),
m AS (SELECT *, median(transaction_dollar_amount) OVER (PARTITION BY credit_card, hour) AS typical_amount FROM t),
s AS (SELECT *, median(abs(transaction_dollar_amount - typical_amount)) OVER (PARTITION BY credit_card) AS spread FROM m)
SELECT * EXCLUDE (spread), 0.6745::DOUBLE * (transaction_dollar_amount - typical_amount) / spread AS robust_z
FROM s WHERE spread > 0 AND 0.6745::DOUBLE * (transaction_dollar_amount - typical_amount) / spread > 3.5
"""

CARD_IMPOSSIBLE_TRAVEL_SQL = """
WITH t AS (SELECT DISTINCT txn_id, credit_card, date, Lat, Long FROM card_txns
           WHERE Lat BETWEEN -90 AND 90 AND Long BETWEEN -180 AND 180),
p AS (SELECT *, lag(txn_id) OVER w AS previous_txn_id, lag(date) OVER w AS date0, lag(Lat) OVER w AS lat0, lag(Long) OVER w AS long0
      FROM t WINDOW w AS (PARTITION BY credit_card ORDER BY date, txn_id)),
d AS (SELECT txn_id, credit_card, date, previous_txn_id, (epoch_us(date) - epoch_us(date0)) / 3.6e9::DOUBLE AS hours,
             2 * 6371.0::DOUBLE * asin(least(1, sqrt(sin(radians(Lat - lat0) / 2) ^ 2
                 + cos(radians(lat0)) * cos(radians(Lat)) * sin(radians(Long - long0) / 2) ^ 2))) AS distance_km
      FROM p WHERE previous_txn_id IS NOT NULL)
SELECT *, CASE WHEN hours > 0 THEN distance_km / hours END AS speed_kmh
FROM d WHERE distance_km > 100 AND (hours = 0 OR distance_km / hours > 900)
"""
