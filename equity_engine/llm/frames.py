"""Small helpers that the corpus operators share: stored tables, batch access and running totals."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equity_engine.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read of the table, never a
    second computation, and every later use sees the same rows.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Tables that a job needs only while it works: a database of its own in the shared checkpoint folder.

    Like `stored`, its tables cut the lineage. They go with `drop`, or at the end of the `with` block.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.name = spark, f"work_{uuid.uuid4().hex}"

    def __enter__(self) -> Workspace:
        path = run_dir(self.spark, "work").replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE DATABASE {self.name} LOCATION '{path}'")
        return self

    def __exit__(self, *error: object) -> None:
        self.spark.sql(f"DROP DATABASE {self.name} CASCADE")

    def store(self, df: DataFrame, name: str, by: str | None = None) -> DataFrame:
        """Write `df` and read it back; with `by`, in buckets of that column, so that joins on it don't move the table."""
        writer = df.write
        if by:
            # As many buckets as a shuffle has partitions, so that the other side of a join needs one shuffle only.
            parts = min(int(self.spark.conf.get("spark.sql.shuffle.partitions")), 100_000)
            writer = df.repartition(parts, by).write.bucketBy(parts, by)
        writer.format("parquet").option("compression", "zstd").saveAsTable(f"{self.name}.{name}")
        free_shuffles(self.spark)
        return self.spark.table(f"{self.name}.{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {self.name}.{name}")


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now; it does so when the driver collects its garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def column_bytes(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A text or binary column as bytes; null counts as empty."""
    return [x or b"" for x in batch.column(name).cast(pa.large_binary()).to_pylist()]


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply a function to every Arrow batch; `make` builds it once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            if batch.num_rows:
                yield work(batch)
        # The next task may run in the same process.
        del work
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def running_total(df: DataFrame, value: str, by: list[str], block: Column, order: list[str], name: str) -> DataFrame:
    """Add `name`: the sum of `value` over the rows before each row, in (block, order) order within `by`.

    Blocks are summed first, so no task holds more than one block's rows or one
    row per block, however many rows share a key. `order` must be unique within
    a block.
    """
    keyed = df.withColumn("_block", block)
    sums = keyed.groupBy(*by, "_block").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(
        *[F.col(c).alias(f"_by_{c}") for c in by],
        F.col("_block").alias("_base_block"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"),
    )
    same = F.col("_block") == F.col("_base_block")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    inside = Window.partitionBy(*by, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(value).over(inside), F.lit(0))
    return (
        keyed.withColumn("_before", before)
        .join(bases, same)
        .withColumn(name, F.col("_base") + F.col("_before"))
        .select(*df.columns, name)
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")
