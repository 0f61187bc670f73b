"""Structured Streaming jobs over line and corpus-record streams.

Progress lives in Spark's checkpoint folder, so a stopped query resumes where
it left off.  Sinks are exactly-once:

* Spark's file sink (append) logs committed files, for typed tables;
* ``foreachBatch`` sinks write one committed unit per batch id (see
  ``sources.committed``); a batch replayed after a failure finds its unit
  committed and is skipped, so nothing is written twice.

Each batch appends the n-gram counts of its own lines as a unit, periodic snapshots
add them up, and the current table is the sum over the latest snapshot and the units
after it.  So no executor has to hold the counts of the whole stream in memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexicast.functions.parsing import corpus_record_fields
from lexicast.functions.text import utc_day
from lexicast.operators.features import held_caches
from lexicast.operators.ngrams import COUNTED_PIECES, corpus_counts, merge_counts, ngram_occurrences, with_tokens
from lexicast.plans import prediction
from lexicast.profiles import TextProfile
from lexicast.sources import committed
from lexicast.sources.tables import spread


def _unit(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def read_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder`` (optionally only files matching ``glob``).

    A batch takes ``files_per_batch`` files, or files up to ``bytes_per_batch`` if given.
    """
    reader = spark.readStream.schema(schema)
    reader = (reader.option("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch
              else reader.option("maxFilesPerTrigger", files_per_batch))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


# ------------------------------------------------------------- n-gram counts


def _snapshots(table_dir: str) -> str:
    return f"{table_dir}-snapshots"


def count_stream(spark: SparkSession, lines: DataFrame, text_col: str, profile: TextProfile,
                 table_dir: str, checkpoint: str, on_batch=None, wait: bool = True,
                 compact_every: int = 20) -> StreamingQuery:
    """Keep the n-gram count table of a line stream current (update mode).

    Each batch appends a unit with the counts of its own lines.
    Every ``compact_every`` batches a snapshot of the whole table is committed,
    so reading the table never merges more than ``compact_every`` units on top
    of one snapshot.  ``on_batch(spark, batch_id)`` runs after a batch's unit
    (and snapshot) is committed.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        committed.write_once(spark, table_dir, _unit(batch_id), corpus_counts(spread(batch, COUNTED_PIECES), text_col, profile))
        if (batch_id + 1) % compact_every == 0:
            committed.write_once(spark, _snapshots(table_dir), _unit(batch_id),
                                 current_counts(spark, table_dir, upto=batch_id))
        if on_batch is not None:
            on_batch(spark, batch_id)

    query = (lines.select(text_col).writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(query, wait)


def current_counts(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame:
    """The count table: the latest snapshot and all later units, added up (n = 0 present)."""
    limit = upto if upto is not None else float("inf")
    snaps = {int(u[1:]): p for u, p in committed.committed_units(spark, _snapshots(table_dir)).items()
             if int(u[1:]) <= limit}
    base = max(snaps) if snaps else -1
    units = [p for u, p in committed.committed_units(spark, table_dir).items() if base < int(u[1:]) <= limit]
    paths = ([snaps[base]] if snaps else []) + units
    if not paths:
        return spark.createDataFrame([(0, None, None, None, 0)], "n int, w1 string, w2 string, w3 string, cnt bigint")
    counts = spark.read.parquet(*paths)
    return merge_counts(counts) if len(paths) > 1 else counts


def prediction_stream(spark: SparkSession, lines: DataFrame, text_col: str, profile: TextProfile,
                      state_dir: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Counts as in ``count_stream``; after every batch the complete ranked table is published."""
    table_dir = f"{state_dir}/counts"
    model_dir = f"{state_dir}/models"

    def publish(s: SparkSession, batch_id: int) -> None:
        if committed.committed_attempt(s, model_dir, _unit(batch_id)) is None:
            with held_caches() as held:
                model = prediction.model_from_counts(current_counts(s, table_dir, upto=batch_id))
                committed.write_once(s, model_dir, _unit(batch_id), model)
            for df in held:
                df.unpersist()

    return count_stream(spark, lines, text_col, profile, table_dir, checkpoint, on_batch=publish, wait=wait)


def latest_model(spark: SparkSession, state_dir: str) -> DataFrame:
    units = committed.committed_units(spark, f"{state_dir}/models")
    if not units:
        return spark.createDataFrame([], "w1 string, w2 string, w3 string, p float, rank int")
    return spark.read.parquet(units[max(units)])


# ------------------------------------------------------------ lateness

#: Rows of a file whose running maximum is taken in one task.
BLOCK_ROWS = 1 << 16
DAY = dt.timedelta(days=1)
MICROSECOND = dt.timedelta(microseconds=1)


def arrivals(lines: DataFrame) -> DataFrame:
    """A file stream with each row's place in the order of arrival: its file, oldest first, and position."""
    file = F.struct("_metadata.file_modification_time", "_metadata.file_path")
    return lines.select("*", file.alias("__file"), F.col("_metadata.row_index").alias("__row"))


def with_lateness(batch: DataFrame, seen: int | None, lateness: dt.timedelta) -> DataFrame:
    """Add ``watermark``, the largest ``modified_at`` of all earlier rows less ``lateness``, and ``late``.

    ``seen`` is the largest time of earlier batches in epoch microseconds.  The running
    maximum is taken within blocks of rows and carried over by one number per block.
    """
    at = F.unix_micros("modified_at")
    rows = batch.withColumn("__block", F.floor(F.col("__row") / BLOCK_ROWS))
    place, before = ["__file", "__block"], (Window.unboundedPreceding, -1)
    tops = rows.groupBy(*place).agg(F.max(at).alias("__top"))
    carried = tops.select(*place, F.max("__top").over(Window.orderBy(*place).rowsBetween(*before)).alias("__carried"))
    within = F.max(at).over(Window.partitionBy(*place).orderBy("__row").rowsBetween(*before))
    top = F.greatest(F.lit(seen).cast("bigint"), "__carried", "__within")
    marked = (rows.withColumn("__within", within).join(carried, place)
              .withColumn("watermark", F.timestamp_micros(top - lateness // MICROSECOND)))
    late = F.coalesce(F.col("modified_at") < F.col("watermark"), F.lit(False))
    return marked.withColumn("late", late).drop(*place, "__row", "__within", "__carried")


def _seen(spark: SparkSession, out_dir: str, batch_id: int) -> int | None:
    """The largest time up to a batch (epoch microseconds), as that batch recorded it."""
    path = committed.committed_attempt(spark, f"{out_dir}/maxima", _unit(batch_id)) if batch_id >= 0 else None
    return spark.read.parquet(path).first()[0] if path else None


def _record_seen(spark: SparkSession, out_dir: str, batch_id: int, top: int | None) -> None:
    committed.write_once(spark, f"{out_dir}/maxima", _unit(batch_id), spark.createDataFrame([(top,)], "top bigint"))


def _largest_time(batch: DataFrame, seen: int | None) -> int | None:
    top = batch.agg(F.max(F.unix_micros("modified_at"))).first()[0]
    return max((t for t in (seen, top) if t is not None), default=None)


# -------------------------------------------------------- daily trigram counts


def _first_open_day(top: int | None, lateness: dt.timedelta) -> str:
    """The first UTC day (ISO format) that a line arriving after time ``top`` may still change."""
    if top is None:
        return dt.date.min.isoformat()
    return (dt.date(1970, 1, 1) + DAY * ((top * MICROSECOND - lateness) // DAY)).isoformat()


def _counted_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """Daily counts summed over all batches."""
    units = committed.committed_units(spark, f"{out_dir}/counts")
    if not units:
        return spark.createDataFrame([], "day date, w1 string, w2 string, w3 string, cnt bigint")
    return spark.read.parquet(*units.values()).groupBy("day", "w1", "w2", "w3").agg(F.sum("cnt").alias("cnt"))


def daily_trigram_stream(spark: SparkSession, lines: DataFrame, profile: TextProfile, out_dir: str, checkpoint: str,
                         lateness: dt.timedelta = dt.timedelta(days=14), wait: bool = True) -> StreamingQuery:
    """Trigram counts per UTC day of ``modified_at``, without lines that arrive too late.

    Each batch commits the counts of its own lines.  A day is emitted, as a unit of
    ``days``, once no later line can change it.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        seen = _seen(spark, out_dir, batch_id - 1)
        kept = with_lateness(batch, seen, lateness).where(~F.col("late")).select(utc_day(F.col("modified_at")).alias("day"), "line")
        occ = ngram_occurrences(with_tokens(kept, "line", profile), keep=("day",)).where(F.col("n") == 3)
        committed.write_once(spark, f"{out_dir}/counts", _unit(batch_id),
                             occ.groupBy("day", "w1", "w2", "w3").agg(F.sum("w").alias("cnt")))
        top = _largest_time(batch, seen)
        first, last = _first_open_day(seen, lateness), _first_open_day(top, lateness)
        if first < last:
            closed = _counted_days(spark, out_dir).where(f"day >= date '{first}' AND day < date '{last}'")
            committed.write_once(spark, f"{out_dir}/days", _unit(batch_id), closed)
        _record_seen(spark, out_dir, batch_id, top)

    query = (arrivals(lines).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _run(query, wait)


def final_daily_counts(spark: SparkSession, out_dir: str, lateness: dt.timedelta = dt.timedelta(days=14)) -> DataFrame:
    """The emitted days, and the days still open at the end of the input as counted so far."""
    batches = committed.list_names(spark, f"{out_dir}/maxima")
    top = _seen(spark, out_dir, int(batches[-1][1:])) if batches else None
    still_open = _counted_days(spark, out_dir).where(f"day >= date '{_first_open_day(top, lateness)}'")
    emitted = committed.committed_units(spark, f"{out_dir}/days")
    return spark.read.parquet(*emitted.values()).unionByName(still_open) if emitted else still_open


# ------------------------------------------------------------ late quarantine


def quarantine_stream(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint: str,
                      lateness: dt.timedelta = dt.timedelta(days=2), wait: bool = True) -> StreamingQuery:
    """Split a line stream into accepted lines and lines behind the event-time watermark.

    The watermark of a line is the largest ``modified_at`` of all lines that arrived
    before it, in its own batch or earlier, minus ``lateness``.  Each batch writes one
    unit with its lines (tagged ``accepted`` or ``late``) and one with the largest time so far.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        seen = _seen(spark, out_dir, batch_id - 1)
        status = F.when(F.col("late"), "late").otherwise("accepted").alias("status")
        tagged = with_lateness(batch, seen, lateness).select("*", status).drop("late")
        committed.write_once(spark, f"{out_dir}/lines", _unit(batch_id), tagged)
        _record_seen(spark, out_dir, batch_id, _largest_time(batch, seen))

    query = (arrivals(lines).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _run(query, wait)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    units = committed.committed_units(spark, f"{out_dir}/lines")
    if not units:
        return spark.createDataFrame([], "file_name string, offset bigint, line string, modified_at timestamp, "
                                         "watermark timestamp")
    rows = spark.read.parquet(*units.values())
    return rows.where(F.col("status") == "late").select("file_name", "offset", "line", "modified_at", "watermark")


# -------------------------------------------------------------- record ingest


def ingest_stream(spark: SparkSession, records: DataFrame, table_dir: str, quarantine_dir: str,
                  checkpoint: str, wait: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Append typed valid corpus records to one table and the rest to a quarantine table."""
    f = corpus_record_fields(F.col("text"))
    tagged = records.select("record_id", "text", *[f[c].alias(c) for c in
                                                   ("ok", "ngram", "year", "match_count", "page_count", "volume_count")])
    valid = tagged.where(F.col("ok")).select("record_id", "ngram", "year", "match_count", "page_count", "volume_count")
    bad = tagged.where(~F.col("ok")).select("record_id", "text")
    q1 = (valid.writeStream.format("parquet").option("path", table_dir)
          .option("checkpointLocation", f"{checkpoint}/valid").trigger(availableNow=True).start())
    q2 = (bad.writeStream.format("parquet").option("path", quarantine_dir)
          .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start())
    return _run(q1, wait), _run(q2, wait)
