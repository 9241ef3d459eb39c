"""Reports on the source tables themselves: profile, key checks, join coverage, correlations,
category frequencies and the modelling holdout assignment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import baskets as bk
from ..operators import profiling, segments
from ..operators.sampling import split_column
from ..sources.tables import KEYS, read_table, read_unique
from .fraud import ip_country

SOURCE_TABLES = ["cardholders", "card_txns", "ad_stats", "visitors", "employees", "ab_visits", "purchases",
                 "ip_ranges", "grocery_catalog", "baskets", "emails_sent", "email_events"]


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, completeness and numeric summaries of every column of every source table."""
    return _union([profiling.profile(read_table(spark, base_dir, t), t) for t in SOURCE_TABLES])


def key_uniqueness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table: rows, distinct natural keys, exact repeats, conflicting keys and null keys."""
    tables = ["cardholders", "card_txns", "ad_stats", "visitors", "employees", "ab_visits", "purchases",
              "baskets", "emails_sent", "email_events"]
    return _union([profiling.key_report(read_table(spark, base_dir, t), KEYS[t], t) for t in tables])


def join_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of fact rows whose reference finds a match: cards, sent emails, IP ranges, catalog items."""
    def r(t: str) -> DataFrame:
        return read_table(spark, base_dir, t)

    cards = profiling.join_coverage(r("card_txns"), r("cardholders"), "credit_card", "card_txns->cardholders")
    emails = profiling.join_coverage(r("email_events"), r("emails_sent"), "email_id", "email_events->emails_sent")
    # IP ranges: look up each distinct address once, weight by its row count
    ips = r("purchases").groupBy("ip_address").agg(F.count(F.lit(1)).alias("_m"))
    found = ip_country(ips.where(F.col("ip_address").isNotNull()).select(F.col("ip_address").alias("user_id"),
                                                                         "ip_address"), r("ip_ranges"))
    hits = found.where(F.col("country").isNotNull()).select(F.col("user_id").alias("ip_address"), F.lit(1).alias("_hit"))
    ipc = ips.join(hits, "ip_address", "left").agg(F.sum("_m").alias("rows"),
                                                   F.sum(F.when(F.col("_hit") == 1, F.col("_m"))).alias("matched"))
    ip_row = profiling.coverage_row(ipc, "purchases->ip_ranges")
    items = r("baskets").select(F.explode(bk.item_ids("item_ids")).alias("item_id"))
    cat = profiling.join_coverage(items, r("grocery_catalog"), "item_id", "baskets->grocery_catalog")
    return _union([cards, emails, ip_row, cat])


CORRELATION_COLUMNS = {
    "visitors": ["age", "new_user", "total_pages_visited", "converted"],
    "employees": ["company_id", "seniority", "salary"],
    "purchases": ["purchase_value", "age", "class"],
    "emails_sent": ["hour", "user_past_purchases"],
}


def table_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first and last five rows of each source table in the order of its key."""
    return _union([profiling.preview(read_table(spark, base_dir, t), key, t) for t, key in KEYS.items()])


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns in the visitor, staff, purchase and email tables."""
    return _union([profiling.correlation_matrix(read_unique(spark, base_dir, t), cols, t)
                   for t, cols in CORRELATION_COLUMNS.items()])


CATEGORY_COLUMNS = {
    "visitors": ["country", "source", "new_user"],
    "ab_visits": ["experiment", "browser", "browser_language", "country", "test"],
    "purchases": ["source", "browser", "sex"],
    "emails_sent": ["email_text", "email_version", "weekday", "user_country", "hour"],
    "employees": ["company_id", "dept"],
}


def category_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per stored level of each categorical column, one pass per table."""
    outs = []
    for t, cols in CATEGORY_COLUMNS.items():
        f = segments.frequencies(read_table(spark, base_dir, t), cols)
        outs.append(f.select(F.lit(t).alias("table_name"), "column_name", "level", "n", "pct"))
    return _union(outs)


MODEL_IDS = {"visitors": "visitor_id", "employees": "employee_id", "purchases": "user_id", "emails_sent": "email_id"}


def holdout_assignment(spark: SparkSession, base_dir: str, seed: int = 1234) -> DataFrame:
    """Seeded train/test split of each modelling table's ids, one third to test, by id hash."""
    outs = []
    for t, idc in MODEL_IDS.items():
        ids = read_table(spark, base_dir, t).select(F.col(idc).alias("id")).where(F.col("id").isNotNull()).distinct()
        outs.append(ids.select(F.lit(t).alias("table_name"), "id", split_column("id", seed=seed).alias("split")))
    return _union(outs)


# ---- reference SQL (DuckDB, source tables registered as views) ----------------

HOLDOUT_ASSIGNMENT_SQL = """
WITH ids AS (SELECT DISTINCT 'visitors' AS table_name, visitor_id AS id FROM visitors
             UNION ALL SELECT DISTINCT 'employees', employee_id FROM employees
             UNION ALL SELECT DISTINCT 'purchases', user_id FROM purchases
             UNION ALL SELECT DISTINCT 'emails_sent', email_id FROM emails_sent)
SELECT table_name, id,
       CASE WHEN ('0x' || substr(md5('1234:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT < 4294967296 // 3
            THEN 'test' ELSE 'train' END AS split
FROM ids WHERE id IS NOT NULL
"""
