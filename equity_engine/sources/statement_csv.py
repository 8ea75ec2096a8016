"""Wide financial-statement CSV files, read into the layout of the landing table `statement_lines`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.operators.statements import PERIODS

#: Stands for a line break inside a quoted field while a file is cut into lines.
_BREAK = "\x1e"


def read_statement_files(spark: SparkSession, root: str) -> DataFrame:
    """Every statement CSV at any depth below `root`, one row per line that isn't empty.

    A line's number is its place in the file; a quoted field may hold commas, quotes and
    line breaks. Path and time come from the file itself. Statement files have some fifty
    lines, so each is read whole.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    # Every second part between quotes is inside a quoted field.
    parts = F.transform(F.split("value", '"'), lambda x, i: F.when(i % 2 == 1, F.replace(x, F.lit("\n"), F.lit(_BREAK))).otherwise(x))
    path = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    lines = reader.text(root, wholetext=True).select(
        F.coalesce(F.try_url_decode(path), "_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.posexplode(F.split(F.array_join(parts, '"'), "\r?\n")).alias("at", "line"),
    )
    names = [f"c{i}" for i in range(PERIODS + 1)]
    fields = F.from_csv("line", ", ".join(f"{name} string" for name in names), {"escape": '"'})
    lines = lines.filter(F.col("line") != "").withColumn("fields", fields)
    texts = [F.coalesce(F.replace(F.col(f"fields.{name}"), F.lit(_BREAK), F.lit("\n")), F.lit("")) for name in names]
    return lines.select(
        "file_path", "file_modified", (F.col("at") + 1).cast("int").alias("line_no"), texts[0].alias("label"), F.array(*texts[1:]).alias("cells")
    )
