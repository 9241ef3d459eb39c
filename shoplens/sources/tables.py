"""Declared schemas of the shop's source tables and a reader that applies them.

Declaring the schema keeps card numbers 64-bit, zip codes as text with their
leading zeros and times as wall-clock timestamps without a zone, whatever the
file format, and lets Spark skip schema inference on large folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "cardholders": _schema(("credit_card", _L), ("city", _S), ("state", _S),
                           ("zipcode", _S), ("credit_card_limit", _L)),
    "card_txns": _schema(("txn_id", _L), ("credit_card", _L), ("date", _TS),
                         ("transaction_dollar_amount", _D), ("Long", _D), ("Lat", _D),
                         ("ingested_at", _TS)),
    "ad_stats": _schema(("date", _DATE), ("ad", _S), ("shown", _L), ("clicked", _L),
                        ("converted", _L), ("avg_cost_per_click", _D), ("total_revenue", _D)),
    "visitors": _schema(("visitor_id", _L), ("country", _S), ("age", _I), ("new_user", _I),
                        ("source", _S), ("total_pages_visited", _I), ("converted", _I)),
    "employees": _schema(("employee_id", _L), ("company_id", _I), ("dept", _S),
                         ("seniority", _I), ("salary", _D), ("join_date", _DATE),
                         ("quit_date", _DATE)),
    "ab_visits": _schema(("experiment", _S), ("user_id", _L), ("date", _DATE),
                         ("signup_date", _DATE), ("country", _S), ("browser", _S),
                         ("browser_language", _S), ("test", _I), ("pages_visited", _I),
                         ("conversion", _I)),
    "purchases": _schema(("user_id", _L), ("signup_time", _TS), ("purchase_time", _TS),
                         ("purchase_value", _D), ("device_id", _S), ("source", _S),
                         ("browser", _S), ("sex", _S), ("age", _I), ("ip_address", _D),
                         ("class", _I)),
    "logins": _schema(("login_id", _L), ("user_id", _L), ("login_time", _TS), ("device_id", _S),
                      ("ip_address", _D)),
    "ip_ranges": _schema(("lower_bound_ip_address", _D), ("upper_bound_ip_address", _D),
                         ("country", _S)),
    "grocery_catalog": _schema(("item_id", _I), ("item_name", _S)),
    "baskets": _schema(("basket_id", _L), ("user_id", _L), ("item_ids", _S)),
    "emails_sent": _schema(("email_id", _L), ("email_text", _S), ("email_version", _S),
                           ("hour", _I), ("weekday", _S), ("user_country", _S),
                           ("user_past_purchases", _I), ("sent_at", _TS)),
    "email_events": _schema(("email_id", _L), ("event", _S), ("event_time", _TS),
                            ("ingested_at", _TS)),
}

# Natural key of each table; repeated keys are exact copies of one row.
KEYS: dict[str, list[str]] = {
    "cardholders": ["credit_card"],
    "card_txns": ["txn_id"],
    "ad_stats": ["ad", "date"],
    "visitors": ["visitor_id"],
    "employees": ["employee_id"],
    "ab_visits": ["experiment", "user_id"],
    "purchases": ["user_id"],
    "baskets": ["basket_id"],
    "emails_sent": ["email_id"],
    "email_events": ["email_id", "event"],
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def distinct_on_key(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key. Repeated keys are promised to be exact copies, so any copy will do.

    Rows with a null key part are kept as they are: a null never equals another key.
    """
    cond = None
    for k in key:
        c = df[k].isNotNull()
        cond = c if cond is None else cond & c
    keyed = df.where(cond).dropDuplicates(key)
    unkeyed = df.where(~cond)
    return keyed.unionByName(unkeyed)


def read_unique(spark: SparkSession, base_dir: str, name: str, where: Column | None = None) -> DataFrame:
    """Read a table with repeated natural-key rows reduced to one.

    As repeats are copies, the rows ``where`` holds can be chosen first: the condition then reaches the scan.
    """
    df = read_table(spark, base_dir, name)
    if where is not None:
        df = df.where(where)
    key = KEYS.get(name)
    if not key:
        return df
    if name in ("cardholders", "grocery_catalog", "baskets", "emails_sent"):
        return df  # key is promised unique
    return df.dropDuplicates(key) if _key_never_null(name, key) else distinct_on_key(df, key)


_NEVER_NULL = {
    "card_txns": {"txn_id"}, "ad_stats": {"ad", "date"}, "visitors": {"visitor_id"},
    "employees": {"employee_id"}, "ab_visits": {"experiment", "user_id"},
    "purchases": {"user_id"}, "email_events": {"email_id", "event"},
}


def _key_never_null(name: str, key: list[str]) -> bool:
    return set(key) <= _NEVER_NULL.get(name, set())
