"""Streaming jobs over the dataset tables.

A table's Parquet files, one or many, are read as a file stream in batches of bounded size;
state, checkpoints and outputs live in a fresh folder under the shared
checkpoint folder.  Each job runs its stream over all available input and
returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexicast.plans.text_jobs import text_profile
from lexicast.sources.tables import fresh_dir, is_folder, read_table
from lexicast.streaming import ngram_stream as ns


#: Bytes per batch.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, dataset_dir: str, name: str, bytes_per_batch: int | None = None) -> DataFrame:
    schema = read_table(spark, dataset_dir, name).schema
    table = f"{dataset_dir.rstrip('/')}/{name}.parquet"
    if is_folder(spark, table):
        return ns.read_stream(spark, table, schema, bytes_per_batch=bytes_per_batch)
    return ns.read_stream(spark, dataset_dir, schema, glob=f"{name}.parquet", bytes_per_batch=bytes_per_batch)


def streaming_ngram_counts(spark: SparkSession, dataset_dir: str, state_dir: str | None = None) -> DataFrame:
    """N-gram counts of the streamed text lines, kept current batch by batch."""
    state = state_dir or fresh_dir(spark, "stream-counts")
    lines = table_stream(spark, dataset_dir, "text_lines", BATCH_BYTES)
    ns.count_stream(spark, lines, "line", text_profile(spark, dataset_dir), f"{state}/table", f"{state}/checkpoint")
    return ns.current_counts(spark, f"{state}/table")


def streaming_prediction_table(spark: SparkSession, dataset_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ranked next-word table of the streamed text lines, republished after every batch."""
    state = state_dir or fresh_dir(spark, "stream-model")
    lines = table_stream(spark, dataset_dir, "text_lines", BATCH_BYTES)
    ns.prediction_stream(spark, lines, "line", text_profile(spark, dataset_dir), state, f"{state}/checkpoint")
    return ns.latest_model(spark, state)


def streaming_daily_trigram_counts(spark: SparkSession, dataset_dir: str, state_dir: str | None = None) -> DataFrame:
    """Trigram counts per day of file modification time, with a 14-day lateness allowance."""
    state = state_dir or fresh_dir(spark, "stream-daily")
    lines = table_stream(spark, dataset_dir, "text_lines", BATCH_BYTES)
    ns.daily_trigram_stream(spark, lines, text_profile(spark, dataset_dir), f"{state}/out", f"{state}/checkpoint")
    return ns.final_daily_counts(spark, f"{state}/out")


def late_file_quarantine_stream(spark: SparkSession, dataset_dir: str, state_dir: str | None = None) -> DataFrame:
    """Lines that arrived behind the event-time watermark, diverted to a quarantine table."""
    state = state_dir or fresh_dir(spark, "stream-late")
    lines = table_stream(spark, dataset_dir, "text_lines", BATCH_BYTES)
    ns.quarantine_stream(spark, lines, f"{state}/out", f"{state}/checkpoint")
    return ns.quarantined_lines(spark, f"{state}/out")


def streaming_corpus_ingest(spark: SparkSession, dataset_dir: str, state_dir: str | None = None) -> DataFrame:
    """Typed valid corpus records ingested from a stream, malformed ones quarantined."""
    state = state_dir or fresh_dir(spark, "stream-ingest")
    records = table_stream(spark, dataset_dir, "ngram_records", BATCH_BYTES)
    ns.ingest_stream(spark, records, f"{state}/valid", f"{state}/quarantine", f"{state}/checkpoint")
    return spark.read.parquet(f"{state}/valid")
