"""Employee retention analyses: headcount over time, tenure, quit rates and clean records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import bands
from ..operators import distributions, joins, quality, segments
from ..sources.files import materialize
from ..sources.tables import read_table, read_unique
from .common import derived_path, output_path

CUTOFF = "2015-12-13"  # last day covered by the staff records
FIRST_DAY = "2011-01-24"  # first join date in the records
MAX_SENIORITY = 40  # seniority of this many years or more is a recording error


def employee_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per employee, quit-before-join records left out."""
    return read_unique(spark, base_dir, "employees", F.col("quit_date").isNull() | (F.col("quit_date") >= F.col("join_date")))


def employees_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated staff records; outliers and impossible dates quarantined with a reason."""
    df = read_table(spark, base_dir, "employees")
    rules = [
        ("null_join_date", F.col("join_date").isNull()),
        ("seniority_outlier", F.col("seniority") >= MAX_SENIORITY),
        ("quit_before_join", F.col("quit_date") < F.col("join_date")),
    ]
    return quality.clean_and_quarantine(spark, df, rules, ["employee_id"],
                                        output_path(spark, base_dir, "clean", "employees"))


def employee_tenure(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Tenure in days, quit flag (censored at the cutoff) and bands per employee."""
    cut = F.to_date(F.lit(cutoff))
    df = employee_rows(spark, base_dir).where(F.col("seniority") < MAX_SENIORITY)
    quit = F.col("quit_date").isNotNull() & (F.col("quit_date") <= cut)
    tenure = F.when(quit, F.datediff("quit_date", "join_date")).otherwise(F.datediff(cut, "join_date"))
    s_cuts, s_labels = bands.SALARY
    t_cuts, t_labels = bands.TENURE_DAYS
    n_cuts, n_labels = bands.SENIORITY
    return df.select(
        "employee_id", "company_id", "dept", quit.cast("int").alias("quit"),
        tenure.cast("int").alias("tenure_days"),
        bands.bucketize("salary", s_cuts, s_labels).alias("salary_band"),
        bands.bucketize(tenure, t_cuts, t_labels).alias("tenure_band"),
        bands.bucketize("seniority", n_cuts, n_labels).alias("seniority_band"))


def employee_retention_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kaplan-Meier share of employees still on staff after each tenure, per company and for all."""
    days = employee_tenure(spark, base_dir) \
        .select(F.explode(F.array(F.col("company_id").cast("string"), F.lit("all"))).alias("company"), "tenure_days", "quit") \
        .groupBy("company", "tenure_days").agg(F.count(F.lit(1)).alias("_members"), F.sum("quit").alias("quits"))
    longer = Window.partitionBy("company").orderBy(F.desc("tenure_days"))
    shorter = Window.partitionBy("company").orderBy("tenure_days")
    return days.withColumn("at_risk", F.sum("_members").over(longer)) \
        .withColumn("survival", F.product(1 - F.col("quits") / F.col("at_risk")).over(shorter)) \
        .where("quits > 0").select("company", "tenure_days", "at_risk", "quits", "survival")


def employee_headcount(spark: SparkSession, base_dir: str, first_day: str = FIRST_DAY,
                       last_day: str = CUTOFF) -> DataFrame:
    """Employees on staff per company and day (join and quit days both count).

    Written once under the shared folder and reused while that write is complete.
    """
    def build() -> DataFrame:
        df = employee_rows(spark, base_dir)
        return joins.active_count(df, "join_date", "quit_date", ["company_id"], first_day, last_day)

    return materialize(spark, derived_path(spark, base_dir, "employee_headcount", ["employees"]), build)


def employee_quit_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of employees who quit per company, department and salary, tenure and seniority band."""
    t = employee_tenure(spark, base_dir)
    dims = ["company_id", "dept", "salary_band", "tenure_band", "seniority_band"]
    out = segments.segment_rates(t, "quit", dims, count_name="employees", hits_name="quitters",
                                 rate_name="quit_rate")
    return out.orderBy(F.desc("quit_rate"), "dimension", "level")


def tenure_histogram_by_company(spark: SparkSession, base_dir: str, width: int = 30,
                                last_edge: int = 1800) -> DataFrame:
    """Quitters' tenure in 30-day bins per company, with percent of the company's quitters.

    Bins are [lo, lo + 30), the last one also holding ``last_edge``; tenures
    outside 0..last_edge are not binned but stay in the company's denominator.
    The per-company total is taken over the aggregated bin rows, so a company
    holding most of the staff never lands in one task.
    """
    from pyspark.sql import Window
    q = employee_tenure(spark, base_dir).where(F.col("quit") == 1)
    b = distributions.uniform_bin_lo(F.col("tenure_days"), 0, last_edge, width)
    per_bin = q.groupBy("company_id", b.alias("bin_lo")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("company_id"))
    return per_bin.withColumn("_quitters", total).where(F.col("bin_lo").isNotNull()) \
        .select("company_id", F.col("bin_lo").cast("int").alias("bin_lo"), "n",
                (100.0 * F.col("n") / F.col("_quitters")).alias("pct"))


# ---- models ------------------------------------------------------------------

QUIT_NUMERIC = ["seniority", "salary"]
QUIT_CATEGORICAL = ["company_id", "dept"]


def quit_model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees with tenure flags joined back to seniority and salary; null salaries dropped."""
    t = employee_tenure(spark, base_dir).select("employee_id", "company_id", "dept", "quit")
    e = read_unique(spark, base_dir, "employees").select("employee_id", "seniority", "salary")
    return t.join(e, "employee_id").where(F.col("salary").isNotNull())


def employee_quit_model(spark: SparkSession, base_dir: str, max_depth: int = 8) -> DataFrame:
    """Random forest predicting quits from company, department, seniority and salary; holdout scores."""
    from ..operators import models
    from .modeling import prepare
    p = prepare(quit_model_rows(spark, base_dir), "employee_id", "quit", QUIT_NUMERIC, QUIT_CATEGORICAL)
    m = models.fit_forest(p.train, num_trees=50, max_depth=max_depth)
    s = m.transform(p.test)
    prob = models.positive_probability(s)
    return s.select("employee_id", F.col("label").cast("int").alias("label"), prob.alias("probability"),
                    (prob > 0.5).cast("int").alias("prediction"))


def employee_quit_importance(spark: SparkSession, base_dir: str, max_depth: int = 8) -> DataFrame:
    """Share of each column in a quit-predicting forest's impurity reduction, levels of a category added up."""
    from ..operators import models
    from .modeling import prepare
    p = prepare(quit_model_rows(spark, base_dir), "employee_id", "quit", QUIT_NUMERIC, QUIT_CATEGORICAL)
    forest = models.fit_forest(p.train, num_trees=50, max_depth=max_depth)
    shares = dict.fromkeys(QUIT_CATEGORICAL + QUIT_NUMERIC, 0.0)
    for name, share in zip(p.encoding.names, forest.featureImportances.toArray().tolist(), strict=True):
        shares[name.split("=")[0]] += share
    ranked = sorted(shares.items(), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(c, v, i) for i, (c, v) in enumerate(ranked, 1)], "feature string, importance double, rank int")


def employee_knn_select_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation accuracy of k-nearest-neighbour quit prediction for k = 2..9, smallest best k chosen."""
    from .visitors import knn_select_k
    return knn_select_k(quit_model_rows(spark, base_dir), "employee_id", "quit", QUIT_NUMERIC, QUIT_CATEGORICAL)


# ---- reference SQL (DuckDB, source tables registered as views) ----------------

EMPLOYEE_TENURE_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees WHERE seniority < 40 AND (quit_date IS NULL OR quit_date >= join_date)),
t AS (SELECT *, (quit_date IS NOT NULL AND quit_date <= DATE '2015-12-13') AS q FROM e),
d AS (SELECT *, CASE WHEN q THEN quit_date - join_date ELSE DATE '2015-12-13' - join_date END AS td FROM t)
SELECT employee_id, company_id, dept, CAST(q AS INTEGER) AS quit, CAST(td AS INTEGER) AS tenure_days,
       CASE WHEN salary IS NULL OR isnan(salary) THEN NULL WHEN salary < 50000 THEN '<50k' WHEN salary < 150000 THEN '50k-150k'
            WHEN salary < 250000 THEN '150k-250k' ELSE '250k+' END AS salary_band,
       CASE WHEN td < 365 THEN '<1y' WHEN td < 730 THEN '1-2y' WHEN td < 1095 THEN '2-3y' WHEN td < 1460 THEN '3-4y'
            WHEN td < 1825 THEN '4-5y' ELSE '5y+' END AS tenure_band,
       CASE WHEN seniority < 5 THEN '<5' WHEN seniority < 10 THEN '5-9' WHEN seniority < 20 THEN '10-19' ELSE '20+' END AS seniority_band
FROM d
"""

EMPLOYEE_HEADCOUNT_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees WHERE quit_date IS NULL OR quit_date >= join_date),
d AS (SELECT CAST(unnest(generate_series(DATE '2011-01-24', DATE '2015-12-13', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT company_id, day, count(*)::BIGINT AS headcount
FROM e JOIN d ON d.day >= e.join_date AND (e.quit_date IS NULL OR d.day <= e.quit_date)
GROUP BY ALL
"""

EMPLOYEE_RETENTION_CURVE_SQL = f"""
WITH t AS ({EMPLOYEE_TENURE_SQL}),
g AS (SELECT CAST(company_id AS VARCHAR) AS company, tenure_days, quit FROM t UNION ALL SELECT 'all', tenure_days, quit FROM t),
d AS (SELECT company, tenure_days, count(*) AS members, CAST(sum(quit) AS BIGINT) AS quits FROM g GROUP BY 1, 2),
r AS (SELECT *, CAST(sum(members) OVER (PARTITION BY company ORDER BY tenure_days DESC) AS BIGINT) AS at_risk FROM d)
SELECT company, tenure_days, at_risk, quits,
       product(1 - quits::DOUBLE / at_risk) OVER (PARTITION BY company ORDER BY tenure_days) AS survival
FROM r QUALIFY quits > 0
"""
