"""Jobs over a folder of corpus tables: each takes (spark, tables_dir) and returns one row per document,
page, piece or match."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, shared_dir
from . import (
    centroids,
    divergence,
    exact_copies,
    language,
    near_copies,
    neighbours,
    packing,
    passages,
    quality,
    secrets,
    templates,
    toxicity,
    warc,
)


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder on the storage that all executors share."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def remainder(parts: int) -> Column:
    """A document's fixed share: the CRC-32 of its doc_id as text, modulo ``parts``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read(spark, tables_dir, "documents")
    model = language.fit(docs.where(remainder(3) != 1))
    return language.identify(docs, model).select("doc_id", (remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is a good one, learned from four fifths of the labelled ones."""
    ensure_checkpoint_dir(spark)
    measured = quality.document_statistics(read(spark, tables_dir, "documents")).checkpoint()
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(measured.join(labels.where(remainder(5) != 0), "doc_id"))
    return quality.score(measured, model).select("doc_id", (remainder(5) == 0).alias("held_out"), "score",
                                                 (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(docs, labels.where(remainder(5) != 0))
    return toxicity.score(docs, model).select("doc_id", (remainder(5) == 0).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, in its own words or with other numbers, names and units."""
    ensure_checkpoint_dir(spark)
    return templates.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and where they stood."""
    return passages.remove_repeats(read(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.near_copies(read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, searched among all."""
    return neighbours.nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token piece of every document lies in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(read(spark, tables_dir, "documents"))
    placed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(placed, key=["doc_id", "piece"])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts, positions and a digest of the positions."""
    found = secrets.secret_spans(read(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "checked")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == kind)).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("spans")).alias("spans"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, repeated payloads once, and list the records read back."""
    warc.register(spark)
    folder = work_folder(spark, "warc")
    warc.page_records(read(spark, tables_dir, "pages")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder)
    return records.select(warc.page_of(F.col("record_id")).alias("page_id"), "payload_bytes",
                          F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
                          warc.page_of(F.col("refers_to")).alias("refers_to"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the words of each source are from those of the other sources in its language."""
    return divergence.source_divergence(read(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of 40 centroids for every vector of 64 components, after five rounds of moving them."""
    return centroids.cluster(read(spark, tables_dir, "embeddings"))


def copied_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each text that several have, apart from white space."""
    return exact_copies.exact_copies(read(spark, tables_dir, "documents"))
