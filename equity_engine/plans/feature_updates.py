"""Keep a stored feature table current as price files arrive.

A batch of lines is merged into a store of bars. The features of the tickers in it are
worked out anew and held against the stored ones, and only rows that differ are written,
each batch to its own folder. Reading takes the last row written for each ticker and date.
Tickers without new lines are neither computed nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equity_engine.operators.features import build_features
from equity_engine.operators.quotes import typed_lines
from equity_engine.schemas import FEATURES
from equity_engine.session import run_dir
from equity_engine.sources.tables import read_quote_lines
from equity_engine.streaming import bar_store

KEY = ["ticker", "date"]
VALUES = [f for f in FEATURES.fields if f.name not in KEY]


def read_features(spark: SparkSession, store: str) -> DataFrame:
    """The feature table as of the last complete batch; `changed_in` is the batch that last changed a row."""
    paths = bar_store.committed_batches(spark, f"{store}/features")
    if not paths:
        return spark.createDataFrame([], T.StructType([*FEATURES.fields, T.StructField("changed_in", T.IntegerType())]))
    changes = spark.read.parquet(*paths)
    last = F.max_by(F.struct("gone", *[f.name for f in VALUES], "changed_in"), "changed_in").alias("last")
    rows = changes.groupBy(*KEY).agg(last).filter("not last.gone")
    return rows.select(*KEY, *[F.col(f"last.{f.name}") for f in VALUES], "last.changed_in")


def _same(field: T.StructField) -> str:
    """SQL for whether the stored value equals the new one; doubles may differ by rounding."""
    new, old = field.name, f"old.{field.name}"
    if field.dataType != T.DoubleType():
        return f"{new} <=> {old}"
    larger = f"greatest(abs({new}), abs({old}))"
    return f"({new} <=> {old} OR coalesce({larger} < double('inf') AND abs({new} - {old}) <= 1e-9D * {larger}, false))"


def apply_batch(spark: SparkSession, lines: DataFrame, store: str, batch_id: int) -> None:
    """Bring the feature table at `store` up to date with a batch of price lines.

    Batches come in ascending order of their ids. A batch that was applied completely is
    left alone, and one that was interrupted is done again from where the table stood.
    """
    if bar_store.is_committed(spark, f"{store}/features", batch_id):
        return
    typed = typed_lines(lines)
    bar_store.write_changes(bar_store.batch_changes(typed), f"{store}/bars", batch_id)
    touched = spark.read.parquet(bar_store.batch_path(f"{store}/bars", batch_id)).select("ticker").distinct()
    new = build_features(bar_store.read_bars(spark, f"{store}/bars").join(touched, "ticker", "left_semi"))
    old = read_features(spark, store).join(touched, "ticker", "left_semi")
    old = old.select(*KEY, F.struct(*[f.name for f in VALUES]).alias("old"))
    both = new.withColumn("is_new", F.lit(True)).join(old, KEY, "full")
    unchanged = " AND ".join(["is_new IS NOT NULL", "old IS NOT NULL", *map(_same, VALUES)])
    changes = both.filter(f"NOT ({unchanged})").select(
        *KEY, *[f.name for f in VALUES], F.col("is_new").isNull().alias("gone"), F.lit(batch_id).cast("int").alias("changed_in")
    )
    changes.write.mode("overwrite").parquet(bar_store.batch_path(f"{store}/features", batch_id))


def update_feature_table(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Apply the price lines to the stored feature table by year of arrival, and return the table."""
    store = store or run_dir(spark, "feature-store")
    lines = read_quote_lines(spark, data_dir)
    arrived = F.year("file_modified")
    # A handful of years, whatever the number of lines.
    for year in sorted(r["year"] for r in lines.select(arrived.alias("year")).distinct().collect()):
        apply_batch(spark, lines.filter(arrived == year), store, year)
    return read_features(spark, store)
