"""Per-ticker price CSV files: a declared-schema scan and the source file of each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.functions import file_name_from_path, strip_ws
from equity_engine.schemas import PRICE_CSV, PRICE_FIELDS


def scan_price_csv(spark: SparkSession, path_glob: str, recursive: bool = False) -> DataFrame:
    """Read every matching price CSV as one all-text table.

    Line 1 of each file is its header and is skipped; fields are taken by
    position under the declared names (price, close, high, low, open, volume,
    sma_20, sma_50, sma_200), so `sma_200` is null in files with eight
    fields. An empty field is null. No type is inferred: one pass over the
    files, and a malformed file cannot change a column's type.
    """
    reader = (
        spark.read.schema(PRICE_CSV)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .option("nullValue", "")
    )
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.csv(path_glob)


def with_source_file(scanned: DataFrame) -> DataFrame:
    """Add `file_name`, the decoded base name of the file each row was read from."""
    return scanned.select(file_name_from_path(F.col("_metadata.file_path")).alias("file_name"), *scanned.columns)


#: The header name of each price field.
CSV_HEADERS = dict(zip(PRICE_FIELDS, ["Close", "High", "Low", "Open", "Volume", "20_SMA", "50_SMA", "200_SMA"]))


#: The header names of the column with the bar date, the first one present counting.
DATE_HEADERS = ["Date", "Price"]

#: One field of a CSV line with the comma before it: quoted, with quotes doubled inside, or plain.
_FIELD = r'(?:^|,)(?:"[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def csv_cells(line: str) -> Column:
    """The fields of a CSV line, however many it has; an empty one is null."""
    quoted = F.transform(
        F.regexp_extract_all(line, F.lit(_FIELD), F.lit(0)),
        lambda cell: F.replace(F.regexp_replace(cell, r'^,?"?|"$', ""), F.lit('""'), F.lit('"')),
    )
    cells = F.when(F.col(line).contains('"'), quoted).otherwise(F.split(line, ","))
    return F.transform(cells, lambda cell: F.nullif(cell, F.lit("")))


def read_price_files(spark: SparkSession, root: str) -> DataFrame:
    """Every price CSV below `root` in the layout of the landing table `quote_lines`.

    A line's number is its place in its file, and its values belong to the columns
    that the file's own header names, in any order and beside any others. Path and time
    come from the file itself; a percent-encoded name counts as the name it stands for.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    path = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    files = reader.text(root, wholetext=True).select(
        F.coalesce(F.try_url_decode(path), "_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.split(F.ltrim("value", F.lit("\ufeff")), "\r?\n").alias("all_lines"),
    )
    files = files.withColumn("header", F.element_at("all_lines", 1))
    names = F.transform(csv_cells("header"), strip_ws)
    place = {name: F.nullif(F.array_position(names, name), F.lit(0)).cast("int") for name in [*DATE_HEADERS, *CSV_HEADERS.values()]}
    dated = F.coalesce(*[place[name] for name in DATE_HEADERS], F.lit(1)).alias("at_price")
    places = [place[name].alias(f"at_{field}") for field, name in CSV_HEADERS.items()]
    lines = files.select("file_path", "file_modified", "header", dated, *places, F.posexplode("all_lines").alias("at", "line"))
    lines = lines.filter((F.col("at") > 0) & (F.col("line") != "")).withColumn("cells", csv_cells("line"))
    return lines.select(
        "file_path", "file_modified", (F.col("at") + 1).cast("int").alias("line_no"), "header",
        *[F.try_element_at("cells", F.col(f"at_{field}")).alias(field) for field in ["price", *CSV_HEADERS]],
    )
