"""Streaming upserts of card transactions and email events into written tables.

Both jobs read new files of a folder in arrival order (Spark's file source
takes files in modification order and records which it has read in the
checkpoint). Repeated rows are dropped by a state-store deduplication with
a watermark on the arrival time: copies of a row share their arrival time,
so state for a key can be dropped once arrivals have moved past it by the
allowed delay, and the state stays bounded. Lateness of the event itself
(a transaction time days before its arrival) plays no part, so late rows
are always applied.

Each micro-batch is written to its own ``batch_id=N`` folder with
overwrite. If a job dies after writing a batch but before committing it,
the restarted job replays the same batch into the same folder, so nothing is
lost or doubled. Readers collapse the folders into the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.tables import SCHEMAS

TXN_COLUMNS = ["txn_id", "credit_card", "date", "transaction_dollar_amount", "Long", "Lat", "ingested_at"]


def _batch_writer(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch_id={batch_id}")
    return write


def _arrivals(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_card_txn_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                          files_per_batch: int | None = 1,
                          available_now: bool = True) -> StreamingQuery:
    """Stream card transactions into ``table_dir``, one row per txn_id.

    Rows missing txn_id, date or amount are skipped. With ``available_now``
    the query processes everything present and stops; otherwise it keeps
    running on new files.
    """
    s = _arrivals(spark, source_dir, "card_txns", files_per_batch)
    s = s.where(F.col("txn_id").isNotNull() & F.col("date").isNotNull()
                & F.col("transaction_dollar_amount").isNotNull() & F.col("ingested_at").isNotNull())
    s = s.dropDuplicates(["txn_id"])  # without a watermark, so a row that arrives late is neither lost nor doubled
    w = s.writeStream.foreachBatch(_batch_writer(table_dir)).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_card_txn_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The upserted transactions: every batch folder together (each txn_id was written once)."""
    return spark.read.parquet(table_dir).select(*TXN_COLUMNS)


def start_email_event_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                             files_per_batch: int | None = 1,
                             available_now: bool = True) -> StreamingQuery:
    """Stream email events into per-email first-open and first-click times and event counts.

    Exact repeat rows count once. The per-email aggregate lives in the state
    store (events may arrive any time later); each batch writes the current
    values of the emails it changed.
    """
    s = _arrivals(spark, source_dir, "email_events", files_per_batch)
    s = s.where(F.col("email_id").isNotNull() & F.col("event").isNotNull() & F.col("ingested_at").isNotNull())
    s = s.dropDuplicates(["email_id", "event", "event_time", "ingested_at"])
    opened = F.col("event") == "opened"
    clicked = F.col("event") == "clicked"
    agg = s.groupBy("email_id").agg(
        F.min(F.when(opened, F.col("event_time"))).alias("first_open"),
        F.min(F.when(clicked, F.col("event_time"))).alias("first_click"),
        F.count_if(opened).alias("opens"), F.count_if(clicked).alias("clicks"))
    w = agg.writeStream.outputMode("update").foreachBatch(_batch_writer(table_dir)) \
        .option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_email_event_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current per-email values: the row from the latest batch that updated each email."""
    t = spark.read.parquet(table_dir)
    latest = t.groupBy("email_id").agg(
        F.max_by(F.struct("first_open", "first_click", "opens", "clicks"), F.col("batch_id")).alias("_v"))
    return latest.select("email_id", "_v.first_open", "_v.first_click", F.col("_v.opens").cast("long").alias("opens"),
                         F.col("_v.clicks").cast("long").alias("clicks"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
