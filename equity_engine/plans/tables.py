"""Jobs over the stored tables: reading them back and merging daily deliveries."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.operators.quotes import BAR_COLUMNS, typed_lines
from equity_engine.plans.features import write_feature_table
from equity_engine.schemas import FEATURES, MERGED_DAYS
from equity_engine.session import run_dir
from equity_engine.sources.tables import read_quote_lines, read_table
from equity_engine.streaming import bar_store

MERGED_COLUMNS = BAR_COLUMNS + ["first_seen", "updated_at", "versions"]


def read_feature_table(spark: SparkSession, data_dir: str, features_path: str | None = None) -> DataFrame:
    """Write a fresh feature table (unless a path to an existing one is given) and load it as the dashboard does."""
    path = features_path
    if path is None:
        path = run_dir(spark, "features")
        write_feature_table(spark, data_dir, path)
    return read_table(spark, path, FEATURES, missing="empty")


def merge_delivery_batch(lines: DataFrame, store: str, batch_id: int) -> None:
    """Upsert one batch of delivered lines into the bar store (idempotent per batch id)."""
    bar_store.write_changes(bar_store.batch_changes(typed_lines(lines)), store, batch_id)


def merge_quote_deliveries(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the arrival days that are new or have new lines into the bars table, and return the table.

    A day's batch is every file whose `file_modified` falls on that day, and its
    batch id is the day as yyyyMMdd. The store remembers which files and how many
    lines each day had when it was merged last, so a later run reads only paths and
    times of the days that are still the same, and merges any other day anew. The change sets of all new days come out of one aggregation on
    `(day, ticker, date)`. The merge rule is associative, so the table equals merging
    the days one by one in any order. A store that grows is compacted after each run.
    """
    store = store or run_dir(spark, "bars-store")
    lines = read_quote_lines(spark, data_dir)
    day = F.coalesce(F.date_format(F.to_date("file_modified"), "yyyyMMdd").cast("bigint"), F.lit(0))
    merged_days = read_table(spark, f"{store}/merged_days", MERGED_DAYS, missing="empty")
    run = F.coalesce("run", F.lit(0))
    merged_before = merged_days.groupBy("batch_id").agg(F.max_by("stamp", run).alias("stamp"))
    present = lines.groupBy(day.alias("batch_id")).agg(
        F.sum(F.xxhash64("file_path", "file_modified").cast("decimal(38,0)")).cast("string").alias("stamp")
    )
    # One row per calendar day.
    new_days = present.join(merged_before, ["batch_id", "stamp"], "left_anti").collect()
    if new_days:
        days = [row["batch_id"] for row in new_days]
        new_lines = lines.filter(day.isin(days))
        if min(days):
            first = datetime.datetime.strptime(str(min(days)), "%Y%m%d").date()
            new_lines = new_lines.filter(F.col("file_modified") >= F.lit(first).cast("timestamp"))
        changes = bar_store.batch_changes(typed_lines(new_lines).withColumn("batch_id", day), by=("batch_id",))
        grows = bool(bar_store.committed_batches(spark, store))
        bar_store.write_many_batches(changes, store)
        this_run = (merged_days.agg(F.max(run)).first()[0] or 0) + 1
        merged = [(row["batch_id"], row["stamp"], this_run) for row in new_days]
        spark.createDataFrame(merged, MERGED_DAYS).coalesce(1).write.mode("append").parquet(f"{store}/merged_days")
        if grows:
            bar_store.compact(spark, store)
    return bar_store.read_bars(spark, store).select(*MERGED_COLUMNS)
