"""Structured Streaming ingest of arriving price-line files into the bars table.

Arriving files (the landing layout of `quote_lines`, as Parquet) are read as a
file stream with a declared schema. Each micro-batch is typed, reduced to its
change set and upserted into the bar store (`bar_store`); progress lives in
the query's checkpoint, so a stopped query resumes where it stopped, and the
batch that was running when it stopped is re-applied under the same batch id,
replacing its own partial output; a batch already committed is left alone. No file is dropped for lateness: the
winning rule, not arrival order, decides which line a bar keeps.

A second sink keeps per-day risk figures current: after a batch's bars are
upserted, the days the batch touched are recomputed from the merged bars and
stored under the batch id; a day's current row is the one of its latest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from equity_engine.functions import risk_score, volatility
from equity_engine.operators.quotes import typed_lines
from equity_engine.schemas import QUOTE_LINES
from equity_engine.streaming import bar_store

BatchFn = Callable[[DataFrame, int], None]

# Input bytes per micro-batch unless a file count is given.
DEFAULT_BATCH_BYTES = 128 * 1024 * 1024

# How much older than the newest file seen a file may be and still be read.
DEFAULT_MAX_FILE_AGE = "36500d"


def upsert_bars(store: str) -> BatchFn:
    """A foreachBatch function that upserts a micro-batch of lines into the bar store."""

    def run(batch: DataFrame, batch_id: int) -> None:
        if bar_store.is_committed(batch.sparkSession, store, batch_id):
            return
        bar_store.write_changes(bar_store.batch_changes(typed_lines(batch)), store, batch_id)

    return run


def daily_risk(bars: DataFrame) -> DataFrame:
    """Per date: bars, bars with a risk score, and the mean and maximum risk score."""
    risk = risk_score(volatility("high", "low", "open"))
    return bars.withColumn("risk", risk).groupBy("date").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.count("risk").alias("n_risk"),
        F.avg("risk").alias("avg_risk"),
        F.max("risk").alias("max_risk"),
    )


def upsert_bars_and_daily_risk(store: str, daily_store: str) -> BatchFn:
    """A foreachBatch function that upserts bars, then revises the days the batch touched."""
    upsert = upsert_bars(store)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        upsert(batch, batch_id)
        touched = spark.read.parquet(bar_store.batch_path(store, batch_id)).select("date").distinct()
        bars = bar_store.read_bars(spark, store).join(touched, "date", "left_semi")
        daily_risk(bars).write.mode("overwrite").parquet(bar_store.batch_path(daily_store, batch_id))

    return run


def read_daily_risk(spark: SparkSession, daily_store: str) -> DataFrame:
    """The current per-day figures: for each date, the row of its latest committed batch."""
    changes = bar_store.read_changes(spark, daily_store)
    if changes is None:
        schema = "date date, n_bars bigint, n_risk bigint, avg_risk double, max_risk double"
        return spark.createDataFrame([], schema)
    latest = F.max_by(F.struct("n_bars", "n_risk", "avg_risk", "max_risk"), "batch_id")
    return changes.groupBy("date").agg(latest.alias("d")).select("date", "d.*")


def start_quote_ingest(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    batch_fn: BatchFn,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    name: str | None = None,
    max_bytes_per_trigger: int = DEFAULT_BATCH_BYTES,
    max_file_age: str = DEFAULT_MAX_FILE_AGE,
) -> StreamingQuery:
    """Start the file-stream ingest of `landing_dir` with `batch_fn` as the sink.

    Micro-batches are sized by bytes: price files are small and many, so a
    fixed file count would give batches whose fixed cost dwarfs their work.
    `max_files_per_trigger`, when given, sizes them by file count instead.
    A file whose modification time is more than `max_file_age` older than the
    newest file seen is ignored by Spark's file source, so the default is a
    century: no file is too late. Spark remembers each file seen within that
    age, so a feed that clears its landing folder can set a shorter one.
    `available_now` processes every file present and stops (the usual
    scheduled run); otherwise the query keeps running and picks up new
    files as they land.
    """
    reader = (
        spark.readStream.schema(QUOTE_LINES)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", max_file_age)
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    stream = reader.parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def bars_with_files(bars: DataFrame) -> DataFrame:
    """The restart report: each bar's close, source line and the number of files applied to it."""
    return bars.select("ticker", "date", "close", "source_file", "source_line", F.col("versions").alias("files_read"))
