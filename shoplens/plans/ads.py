"""Ad group performance: clean daily reports, rankings, smoothing, trends and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import joins, quality, ranking, timeseries
from ..sources.tables import read_table, read_unique
from .common import output_path

SERIES_ORIGIN = "2015-10-01"  # day 0 of the trend regressions


def ad_id(col: str = "ad") -> F.Column:
    """The integer after the last underscore of an ad name, null if there is none."""
    c = F.col(col)
    tail = F.element_at(F.split(c, "_"), -1)
    return F.when(F.instr(c, "_") > 0, tail.try_cast("bigint"))


def _rates(df: DataFrame) -> DataFrame:
    return df.withColumn("ctr", 100 * F.try_divide(F.col("clicked"), F.col("shown"))) \
             .withColumn("cvr", 100 * F.try_divide(F.col("converted"), F.col("clicked")))


def ad_stats_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """One valid row per ad group and day with ad_id, CTR and CVR; invalid rows quarantined."""
    df = read_table(spark, base_dir, "ad_stats")
    rules = [
        ("negative_count", (F.col("shown") < 0) | (F.col("clicked") < 0) | (F.col("converted") < 0)),
        ("clicks_over_impressions", F.col("clicked") > F.col("shown")),
        ("conversions_over_clicks", F.col("converted") > F.col("clicked")),
    ]
    clean = quality.clean_and_quarantine(spark, df, rules, ["ad", "date"],
                                         output_path(spark, base_dir, "clean", "ad_stats"))
    return _rates(clean).select("ad", "date", ad_id().alias("ad_id"), "shown", "clicked", "converted",
                                "avg_cost_per_click", "total_revenue", "ctr", "cvr")


def ad_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals, means and rates per ad group over the whole period, ranked by total revenue."""
    df = read_unique(spark, base_dir, "ad_stats")
    agg = df.groupBy("ad").agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("shown").alias("total_shown"),
        F.sum("clicked").alias("total_clicked"), F.sum("converted").alias("total_converted"),
        F.sum("total_revenue").alias("total_revenue"), F.count("total_revenue").alias("_rev_days"))
    agg = agg.select(
        "ad", "n_days", "total_shown", "total_clicked", "total_converted", "total_revenue",
        F.try_divide(F.col("total_revenue"), F.col("_rev_days")).alias("mean_daily_revenue"),
        (100 * F.try_divide(F.col("total_clicked"), F.col("total_shown"))).alias("ctr"),
        (100 * F.try_divide(F.col("total_converted"), F.col("total_clicked"))).alias("cvr"),
        ad_id().alias("_ad_id"))
    order = [F.col("total_revenue").desc_nulls_last(), F.col("_ad_id").asc_nulls_last(), F.col("ad").asc()]
    return ranking.global_rank(agg, order, "revenue_rank").drop("_ad_id")


def ad_weekly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ad group and ISO week: totals, rates of the totals and revenue per click on days with known revenue."""
    df = read_unique(spark, base_dir, "ad_stats")
    known = F.col("total_revenue").isNotNull() & ~F.isnan("total_revenue")
    weeks = df.groupBy("ad", F.extract(F.lit("YEAROFWEEK"), "date").cast("int").alias("iso_year"),
                       F.weekofyear("date").alias("iso_week")).agg(
        *[F.sum(c).alias(c) for c in ("shown", "clicked", "converted")],
        F.try_divide(F.sum(F.when(known, F.col("total_revenue"))), F.sum(F.when(known, F.col("clicked"))))
        .alias("revenue_per_click"))
    return _rates(weeks).select("ad", "iso_year", "iso_week", "shown", "clicked", "converted", "ctr", "cvr",
                                "revenue_per_click")


def daily_metric_grid(spark: SparkSession, base_dir: str, metric: str = "shown") -> DataFrame:
    """Every ad on every date present anywhere in the reports, value null where it has no row."""
    df = read_unique(spark, base_dir, "ad_stats").select("ad", "date", F.col(metric).cast("double").alias("value"))
    return joins.align_series(df, "ad", "date", "value")


def ad_rolling_median(spark: SparkSession, base_dir: str, metric: str = "shown") -> DataFrame:
    """Centred ten-day rolling median (rows i-5..i+4) of each ad's daily metric on the full date grid."""
    g = daily_metric_grid(spark, base_dir, metric)
    return timeseries.rolling_median(g, "ad", "date", "value").select("ad", "date", "value", "rolling_median")


def ad_trend(spark: SparkSession, base_dir: str, metric: str = "shown", tolerance: float = 0.0) -> DataFrame:
    """Slope of each ad's rolling median against days since the series origin: up, down or flat."""
    rm = ad_rolling_median(spark, base_dir, metric)
    x = F.datediff(F.col("date"), F.to_date(F.lit(SERIES_ORIGIN))).cast("double")
    return timeseries.trend(rm.withColumn("x", x), "ad", "x", "rolling_median", tolerance)


def ad_log_series(spark: SparkSession, base_dir: str, metric: str = "shown") -> DataFrame:
    df = read_unique(spark, base_dir, "ad_stats")
    return timeseries.log_series(df, "ad", "date", metric)


def ad_acf(spark: SparkSession, base_dir: str, metric: str = "shown", max_lag: int = 40) -> DataFrame:
    """Autocorrelation of each ad's log daily metric for lags 1..40 with the 99 % band."""
    return timeseries.acf(ad_log_series(spark, base_dir, metric), "ad", "t", max_lag)


def ad_pacf(spark: SparkSession, base_dir: str, metric: str = "shown", max_lag: int = 40) -> DataFrame:
    """Partial autocorrelation of each ad's log daily metric for lags 1..40."""
    return timeseries.pacf(ad_log_series(spark, base_dir, metric), "ad", "t", max_lag)


def ad_forecast(spark: SparkSession, base_dir: str, metric: str = "shown", horizon: int = 24) -> DataFrame:
    """ARMA(5, 1) fit per ad on the log series and a dynamic 24-day forecast on the log scale."""
    s = ad_log_series(spark, base_dir, metric)
    f = timeseries.forecast(s, "ad", "date", 5, 1, horizon).select("ad", "step", "forecast_date", "log_forecast", "status")
    # an ad without a positive value has no log series; its rows say that the fit failed
    other = read_table(spark, base_dir, "ad_stats").groupBy("ad").agg(F.max("date").alias("_last")) \
        .join(s.select("ad").distinct(), "ad", "left_anti").withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return f.unionByName(other.select("ad", "step", F.date_add("_last", F.col("step")).alias("forecast_date"),
                                      F.lit(None).cast("double").alias("log_forecast"), F.lit("failed").alias("status")))


def ad_metric_wide(spark: SparkSession, base_dir: str, metric: str = "shown") -> DataFrame:
    """Daily metric reshaped to one row per date and one column per ad group (for display)."""
    df = read_unique(spark, base_dir, "ad_stats")
    ads = [r[0] for r in df.select("ad").distinct().orderBy("ad").collect()]
    return df.groupBy("date").pivot("ad", ads).agg(F.first(metric)).orderBy("date")


# ---- reference SQL (DuckDB, source tables registered as views) ----------------

AD_LEADERBOARD_SQL = """
WITH a AS (SELECT DISTINCT * FROM ad_stats),
g AS (SELECT ad, count(*)::BIGINT AS n_days, sum(shown)::BIGINT AS total_shown, sum(clicked)::BIGINT AS total_clicked,
             sum(converted)::BIGINT AS total_converted, sum(total_revenue) AS total_revenue, count(total_revenue) AS rd
      FROM a GROUP BY ad)
SELECT ad, n_days, total_shown, total_clicked, total_converted, total_revenue,
       CASE WHEN rd > 0 THEN total_revenue / rd END AS mean_daily_revenue,
       CASE WHEN total_shown > 0 THEN 100.0 * total_clicked / total_shown END AS ctr,
       CASE WHEN total_clicked > 0 THEN 100.0 * total_converted / total_clicked END AS cvr,
       CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST,
                               TRY_CAST(regexp_extract(ad, '_([0-9]+)$', 1) AS BIGINT) ASC NULLS LAST, ad) AS INTEGER) AS revenue_rank
FROM g
"""

AD_ROLLING_MEDIAN_SQL = """
WITH a AS (SELECT DISTINCT ad, date, CAST(shown AS DOUBLE) AS value FROM ad_stats),
g AS (SELECT ads.ad, ds.date FROM (SELECT DISTINCT ad FROM a) ads, (SELECT DISTINCT date FROM a) ds),
j AS (SELECT g.ad, g.date, a.value FROM g LEFT JOIN a USING (ad, date))
SELECT ad, date, value,
       CASE WHEN count(value) OVER w = 10 THEN median(value) OVER w END AS rolling_median
FROM j WINDOW w AS (PARTITION BY ad ORDER BY date ROWS BETWEEN 5 PRECEDING AND 4 FOLLOWING)
"""

AD_WEEKLY_REPORT_SQL = """
WITH s AS (SELECT DISTINCT ON (ad, date) *, total_revenue IS NOT NULL AND NOT isnan(total_revenue) AS known FROM ad_stats)
SELECT ad, CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(weekofyear(date) AS INTEGER) AS iso_week,
       CAST(sum(shown) AS BIGINT) AS shown, CAST(sum(clicked) AS BIGINT) AS clicked, CAST(sum(converted) AS BIGINT) AS converted,
       100.0::DOUBLE * sum(clicked) / nullif(sum(shown), 0) AS ctr, 100.0::DOUBLE * sum(converted) / nullif(sum(clicked), 0) AS cvr,
       sum(total_revenue) FILTER (WHERE known) / nullif(sum(clicked) FILTER (WHERE known), 0) AS revenue_per_click
FROM s GROUP BY 1, 2, 3
"""
