"""Streaming ingest of the payment feed into the cleaned table.

The source folder is read as a file stream with the declared schema; each
micro-batch is cleaned and appended with the Parquet file sink. Progress is
kept in the checkpoint folder and the sink's own log records which files
each batch committed, so a stopped stream restarted on the same checkpoint
neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions import sql_text as S
from tillroll.operators.quality import clean_transactions
from tillroll.sources.schemas import TRANSACTIONS
from tillroll.streaming.runs import run_with_restart


def start_ingest(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the cleaning stream; returns the StreamingQuery."""
    reader = spark.readStream.schema(TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cleaned = clean_transactions(reader.parquet(source))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(target)


def stream_ingest_transactions(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume everything available in ``source`` and return the cleaned table."""
    start_ingest(spark, source, target, checkpoint, max_files_per_trigger).awaitTermination()
    return spark.read.schema(TRANSACTIONS).parquet(target)


def restarted_stream_ingest(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """The same, but the stream is stopped after its first micro-batch and restarted from its checkpoint."""
    run_with_restart(lambda files: start_ingest(spark, source, target, checkpoint, files))
    return spark.read.schema(TRANSACTIONS).parquet(target)


# DuckDB statement of the cleaned table once the stream has consumed all input.
STREAM_INGEST_TRANSACTIONS_SQL = S.CLEAN_TX
