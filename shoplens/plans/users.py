"""Signed-up users over time: who is still active months later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, read_unique


def _month(time: str) -> Column:
    """Calendar months since year 0, so that months can be subtracted."""
    return F.year(time) * 12 + F.month(time) - 1


def cohort_retention(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Active users of every signup month, month by month up to the last one with any activity.

    ``users``: one row per user_id with signup_time and purchase_time. ``logins``: user_id and login_time,
    repeats allowed; those of other users are left out. A purchase or login makes a user active in its month.
    """
    joined = users.select("user_id", _month("signup_time").alias("_cohort"), _month("purchase_time").alias("_month"))
    months = logins.select("user_id", _month("login_time").alias("_month")).distinct()
    active = joined.unionByName(months.join(joined.select("user_id", "_cohort"), "user_id")).distinct() \
        .groupBy("_cohort", "_month").agg(F.count(F.lit(1)).alias("_active"))
    last = active.agg(F.max("_month")).scalar()
    every = joined.groupBy("_cohort").agg(F.count(F.lit(1)).alias("users")).where(F.col("_cohort") <= last) \
        .withColumn("_month", F.explode(F.sequence("_cohort", last)))
    active_users = F.coalesce("_active", F.lit(0))
    return every.join(active, ["_cohort", "_month"], "left").select(
        F.make_date(F.floor(F.col("_cohort") / 12).cast("int"), F.col("_cohort") % 12 + 1, F.lit(1)).alias("cohort"),
        (F.col("_month") - F.col("_cohort")).alias("months_since"), "users", active_users.alias("active_users"),
        (active_users / F.col("users")).alias("retention"))


def user_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users who signed up in each month, the share still active one, two and more months later."""
    return cohort_retention(read_unique(spark, base_dir, "purchases"), read_table(spark, base_dir, "logins"))


# ---- reference SQL (DuckDB, source tables registered as views) ----------------

USER_COHORT_RETENTION_SQL = """
WITH u AS (SELECT DISTINCT user_id, date_trunc('month', signup_time)::DATE AS cohort FROM purchases),
a AS (SELECT user_id, date_trunc('month', purchase_time)::DATE AS active_month FROM purchases
      UNION SELECT user_id, date_trunc('month', login_time)::DATE FROM logins WHERE user_id IN (SELECT user_id FROM u)),
g AS (SELECT cohort, count(*) AS users FROM u GROUP BY cohort),
m AS (SELECT g.*, unnest(range(0, date_diff('month', cohort, (SELECT max(active_month) FROM a)) + 1))::INT AS months_since FROM g)
SELECT m.cohort, m.months_since, m.users, count(a.user_id) AS active_users, count(a.user_id) / m.users AS retention
FROM m JOIN u USING (cohort)
LEFT JOIN a ON a.user_id = u.user_id AND date_diff('month', m.cohort, a.active_month) = m.months_since
GROUP BY m.cohort, m.months_since, m.users
"""
