"""Decoded workbook sheets to typed bars, and the list of workbooks that failed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Header names of the 'All Data' sheet, in sheet order.
WORKBOOK_HEADER = ["Date", "Close", "High", "Low", "Open", "Volume"]

# Day 0 of spreadsheet serial dates.
SERIAL_EPOCH = "1899-12-30"


def _number(cells: Column, kinds: Column, idx: Column) -> Column:
    """The number in a numeric cell; a skipped or text cell gives null."""
    is_num = F.try_element_at(kinds, idx) == "n"
    v = F.try_element_at(cells, idx).try_cast("double")
    return F.when(is_num & ~F.isnan(v), v)


def workbook_bars(decoded: DataFrame) -> DataFrame:
    """Typed daily bars from decoded sheet rows.

    The first row of each sheet is its header; columns are found by header
    name (falling back to the usual position). Later rows with at least one
    cell are bars, numbered from 1 in sheet order. Dates are serial day
    numbers from 1899-12-30.
    """
    good = decoded.filter(F.col("error").isNull())
    by_source = Window.partitionBy("path")
    first_row = F.min("row_no").over(by_source)
    header = F.max(F.when(F.col("row_no") == first_row, F.col("cells"))).over(by_source)
    rows = good.withColumn("first_row", first_row).withColumn("header", header)
    rows = rows.filter(F.col("row_no") > F.col("first_row"))
    rows = rows.withColumn("data_no", F.row_number().over(by_source.orderBy("row_no")).cast("int"))

    def col_of(name: str, default_pos: int) -> Column:
        pos = F.array_position(F.col("header"), name).cast("int")
        return F.when(pos > 0, pos).otherwise(F.lit(default_pos))

    vals = {n.lower(): _number(F.col("cells"), F.col("kinds"), col_of(n, i)) for i, n in enumerate(WORKBOOK_HEADER, 1)}
    serial = vals.pop("date")
    date = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(serial).cast("int"))
    vol = vals.pop("volume")
    volume = F.when(vol == F.floor(vol), vol.try_cast("bigint"))
    return rows.select(
        "source",
        F.col("data_no").alias("row_no"),
        F.when(serial.isNotNull(), date).alias("date"),
        vals["close"].alias("close"),
        vals["high"].alias("high"),
        vals["low"].alias("low"),
        vals["open"].alias("open"),
        volume.alias("volume"),
    )


def workbook_errors(decoded: DataFrame) -> DataFrame:
    """One row per workbook that cannot be converted: its path and the reason."""
    return decoded.filter(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))


def sheet_rows(decoded: DataFrame) -> DataFrame:
    """Decoded rows in the scan's layout: source, row number, cell texts, error."""
    return decoded.select("source", "row_no", "cells", "error")
