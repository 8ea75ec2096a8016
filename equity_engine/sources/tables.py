"""Reading the raw landing tables and the stored tables the jobs exchange."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from equity_engine import schemas


def read_landing(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """One landing table `<data_dir>/<name>.parquet`, with its declared schema."""
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of delivered price files."""
    return read_landing(spark, data_dir, "quote_lines", schemas.QUOTE_LINES)


def read_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of delivered financial-statement files."""
    return read_landing(spark, data_dir, "statement_lines", schemas.STATEMENT_LINES)


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered spreadsheet files, one row per file in binaryFile layout."""
    return read_landing(spark, data_dir, "workbook_files", schemas.WORKBOOK_FILES)


def read_ticker_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register of listed tickers and their companies."""
    return read_landing(spark, data_dir, "ticker_companies", schemas.TICKER_COMPANIES)


def files_stamp(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Path, size and modification time of every file at or below `path`; it changes when the data does."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def _path_holds_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def read_table(spark: SparkSession, path: str, schema: T.StructType, missing: str = "error") -> DataFrame:
    """Load a stored table written by this library, with its declared schema.

    A path that does not exist or holds no data files is missing: with
    `missing="error"` (what training needs) that raises `FileNotFoundError`
    naming the path; with `missing="empty"` (what the dashboard needs) it gives
    zero rows with the schema.
    """
    if missing not in ("error", "empty"):
        raise ValueError("missing must be 'error' or 'empty'")
    if not _path_holds_files(spark, path):
        if missing == "error":
            raise FileNotFoundError(f"table not found: {path}")
        return spark.createDataFrame([], schema)
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if missing == "error":
            raise FileNotFoundError(f"table not found: {path}") from exc
        return spark.createDataFrame([], schema)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, num_files: int | None = None, sort_by: list[str] | None = None) -> None:
    """Replace the table at `path` with `df`.

    `num_files` fixes the number of output files by a hash repartition on the
    sort key (a range split would sample the data first); the default lets the
    plan decide. `sort_by` orders rows within each file, which keeps Parquet
    min/max statistics tight for filters on those columns.
    """
    out = df
    if num_files is not None:
        out = out.repartition(num_files, *(sort_by or []))
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("overwrite").parquet(path)


FEATURE_SCHEMA = schemas.FEATURES
PREDICTION_SCHEMA = schemas.PREDICTIONS
