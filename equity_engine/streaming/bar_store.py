"""The bars table as a set of per-batch change sets, merged on read.

Plain Parquet has no in-place update, so each arriving batch of price lines
is reduced to one change row per `(ticker, date)` (its winning line, the
earliest arrival and the number of files) and stored under its own batch
folder. Reading the table merges all committed change sets with the same
winning rule, so:

- a later delivery replaces a bar only when its line wins (latest
  `file_modified`, then greater `file_path`, then greater `line_no`), and a
  late batch holding an older delivery never overwrites a newer bar;
- re-applying a batch rewrites its own folder with the same rows, so a rerun
  or a replay after a crash changes nothing;
- a batch becomes visible only once its folder carries Spark's `_SUCCESS`
  marker, so a stop in the middle of a write leaves the table readable.

Each change set is computed with a partial aggregation, and the merge is one
more aggregation on `(ticker, date)`, so neither step gathers a ticker in
one task.

Left alone, every read would merge every change set ever written. `compact`
folds the committed change sets into a snapshot folder named for the last
batch it holds; reads then take the newest committed snapshot plus the
batches after it, so a read costs one table of current bars and the recent
change sets, however long the stream has run. The merge is associative
(greatest line, earliest arrival, summed file counts), so a snapshot merges
with later change sets exactly as its batches would. A snapshot counts only
while the batches it was made from are as they were; if an older day is added or
written again, reads go back to the change sets. Compaction removes
nothing: older folders stay until a retention job outside this library
clears them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.operators.quotes import BAR_VALUES, WINNER_KEY

# In a snapshot's folder, the file that lists its batches; readers of the table skip it by its name.
COVERED = "_batches"

CHANGE_COLUMNS = ["ticker", "date", "win", "first_seen", "n_files"]


def _payload():
    return F.struct(
        *[F.col(c) for c in WINNER_KEY], *[F.col(c) for c in BAR_VALUES], F.col("sma_200_supplied")
    )


def batch_changes(typed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One change row per `(ticker, date)` of a batch of typed lines (see `typed_lines`).

    `by` names columns that split the lines into several batches at once
    (such as a batch id); the change rows then carry them.
    """
    return (
        typed.filter(F.col("ticker").isNotNull())
        .groupBy(*by, "ticker", "date")
        .agg(
            F.max(_payload()).alias("win"),
            F.min("file_modified").alias("first_seen"),
            F.count_distinct("file_path").alias("n_files"),
        )
    )


def batch_path(store: str, batch_id: int) -> str:
    return f"{store.rstrip('/')}/batch_id={batch_id:012d}"


def write_changes(changes: DataFrame, store: str, batch_id: int) -> None:
    """Store a batch's change set under its own folder, replacing an earlier attempt of the same batch."""
    changes.select(*CHANGE_COLUMNS).write.mode("overwrite").parquet(batch_path(store, batch_id))


def is_committed(spark: SparkSession, store: str, batch_id: int) -> bool:
    """Whether the batch's folder carries the mark of a complete write."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(batch_path(store, batch_id), "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_many_batches(changes: DataFrame, store: str) -> None:
    """Store the change sets of many batches in one job, one folder per `batch_id`.

    Rows are range-partitioned on `(batch_id, ticker)`, so each task writes
    the files of a few neighbouring batches and a large batch is split over
    several tasks. Only the batches present are replaced (dynamic partition
    overwrite), so rewriting a batch changes nothing else, and each folder is
    marked committed once the whole write has committed.
    """
    folder = F.lpad(F.col("batch_id").cast("string"), 12, "0")
    out = changes.withColumn("batch_id", folder).select("batch_id", *CHANGE_COLUMNS)
    out.repartitionByRange("batch_id", "ticker").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(store)
    spark = changes.sparkSession
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(store)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for st in fs.listStatus(root):
        marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        if st.isDirectory() and st.getPath().getName().startswith("batch_id=") and not fs.exists(marker):
            fs.create(marker, True).close()


def snapshot_path(store: str, last_batch_id: int) -> str:
    return f"{store.rstrip('/')}/snapshot_upto={last_batch_id:012d}"


def _committed(spark: SparkSession, store: str, prefix: str) -> list[tuple[int, str]]:
    """(number, folder) of the `<prefix><number>` folders whose write completed (they carry `_SUCCESS`)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(store)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        p = st.getPath()
        if st.isDirectory() and p.getName().startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            out.append((int(p.getName()[len(prefix):]), p.toString()))
    return sorted(out)


def committed_batches(spark: SparkSession, store: str, after: int = -1) -> list[str]:
    """Folders of the committed batches whose id is greater than `after`."""
    return [path for batch_id, path in _committed(spark, store, "batch_id=") if batch_id > after]


def _batch_times(spark: SparkSession, store: str, last: int) -> str:
    """Number and modification time of every batch folder up to `last`, from one listing."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and int(name[len("batch_id=") :]) <= last:
            found.append(f"{name} {st.getModificationTime()}")
    return "\n".join(sorted(found))


def latest_snapshot(spark: SparkSession, store: str) -> tuple[int, str] | None:
    """The newest snapshot that still holds for its batches: the last batch id in it and its folder.

    A snapshot lists the batches it was made from. If one was written again since,
    or one with an older number was added, the snapshot no longer counts.
    """
    jvm, snapshots = spark.sparkContext._jvm, _committed(spark, store, "snapshot_upto=")
    for last, path in reversed(snapshots):
        listed = jvm.org.apache.hadoop.fs.Path(path, COVERED)
        fs = listed.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(listed):
            continue
        stream = fs.open(listed)
        made_from = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        if made_from == _batch_times(spark, store, last):
            return last, path
    return None


def read_changes(spark: SparkSession, store: str) -> DataFrame | None:
    """Every committed change set, with its `batch_id` (no snapshot is consulted)."""
    paths = committed_batches(spark, store)
    if not paths:
        return None
    return spark.read.option("basePath", store).parquet(*paths)


def _snapshot_and_batches(
    spark: SparkSession, store: str, snapshot: tuple[int, str] | None, paths: list[str]
) -> DataFrame | None:
    parts = [spark.read.parquet(snapshot[1]).select(*CHANGE_COLUMNS)] if snapshot else []
    if paths:
        parts.append(spark.read.option("basePath", store).parquet(*paths).select(*CHANGE_COLUMNS))
    return reduce(DataFrame.unionByName, parts) if parts else None


def read_current_changes(spark: SparkSession, store: str) -> DataFrame | None:
    """The change rows a read must merge: the newest snapshot and the batches after it."""
    snapshot = latest_snapshot(spark, store)
    paths = committed_batches(spark, store, after=snapshot[0] if snapshot else -1)
    return _snapshot_and_batches(spark, store, snapshot, paths)


def _merge_change_rows(changes: DataFrame) -> DataFrame:
    return changes.groupBy("ticker", "date").agg(
        F.max("win").alias("win"),
        F.min("first_seen").alias("first_seen"),
        F.sum("n_files").alias("n_files"),
    )


def compact(spark: SparkSession, store: str) -> str | None:
    """Fold the newest snapshot and every later committed batch into a new snapshot.

    Returns the folder of the snapshot reads now start from (None for an
    empty store). Run it between stream runs or beside a running stream:
    batches committed after the listing have greater ids and stay outside
    the snapshot.
    """
    snapshot = latest_snapshot(spark, store)
    last = snapshot[0] if snapshot else -1
    newer = [(batch_id, p) for batch_id, p in _committed(spark, store, "batch_id=") if batch_id > last]
    if not newer:
        return snapshot_path(store, snapshot[0]) if snapshot else None
    made_from = _batch_times(spark, store, newer[-1][0])
    changes = _snapshot_and_batches(spark, store, snapshot, [p for _, p in newer])
    merged = _merge_change_rows(changes)
    out = snapshot_path(store, newer[-1][0])
    merged.sortWithinPartitions("ticker", "date").write.mode("overwrite").parquet(out)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out, COVERED)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True)
    stream.write(bytearray(made_from, "utf-8"))
    stream.close()
    return out


def merge_changes(changes: DataFrame) -> DataFrame:
    """Merge change rows into the current bars: the winning line, first arrival, files and update time."""
    merged = _merge_change_rows(changes).withColumn("versions", F.col("n_files").cast("int"))
    return merged.select(
        "ticker",
        "date",
        *[F.col(f"win.{c}").alias(c) for c in BAR_VALUES],
        F.col("win.file_path").alias("source_file"),
        F.col("win.line_no").alias("source_line"),
        "first_seen",
        F.col("win.file_modified").alias("updated_at"),
        "versions",
        F.col("win.sma_200_supplied").alias("sma_200_supplied"),
    )


def read_bars(spark: SparkSession, store: str) -> DataFrame:
    """The current bars table: the newest snapshot and every later committed change set, merged."""
    changes = read_current_changes(spark, store)
    if changes is None:
        from equity_engine.schemas import BARS

        empty = spark.createDataFrame([], BARS)
        return empty.select(
            "*",
            F.lit(None).cast("timestamp").alias("first_seen"),
            F.lit(None).cast("timestamp").alias("updated_at"),
            F.lit(None).cast("int").alias("versions"),
            F.lit(None).cast("boolean").alias("sma_200_supplied"),
        )
    return merge_changes(changes)
