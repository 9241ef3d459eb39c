"""Prepare a folder of raw documents for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a table, which is written as Parquet and read
back as the next stage's documents, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import language, near_copies, packing, queries, secrets, templates
from shoplens.session import ensure_checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the corpus labels."""
    return language.keep_known(docs, language.fit(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies only the document with the smallest doc_id stays; one without doc_id goes."""
    kept = near_copies.near_copies(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id").dropDuplicates(["doc_id"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    ensure_checkpoint_dir(spark)
    leaks = templates.find_leaks(docs, queries.read(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their ids, each with its place in a training sequence."""
    return packing.pack(packing.token_pieces(docs), key=["doc_id", "piece"])


STAGES = [
    ("known languages", keep_known_languages),
    ("one copy", keep_one_copy),
    ("no benchmark leaks", drop_benchmark_leaks),
    ("hide secrets", hide_secrets),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read again."""
    docs = queries.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = queries.work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
