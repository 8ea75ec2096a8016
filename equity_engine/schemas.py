"""Declared schemas of the raw inputs and of the tables the jobs write.

Inputs are read with these schemas rather than inferred, so a scan costs one
pass and a malformed file can never change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Price columns of a per-ticker file, in file order after the date column.
PRICE_FIELDS = ["close", "high", "low", "open", "volume", "sma_20", "sma_50", "sma_200"]

# One row per line of a delivered price file.
QUOTE_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_modified", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("header", T.StringType()),
        T.StructField("price", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in PRICE_FIELDS]
)

# A price CSV file as text: the date column, then the price columns.
PRICE_CSV = T.StructType(
    [T.StructField("price", T.StringType())] + [T.StructField(c, T.StringType()) for c in PRICE_FIELDS]
)

# One row per line of a delivered financial-statement file.
STATEMENT_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_modified", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

# The company behind each listed ticker.
TICKER_COMPANIES = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("company", T.StringType())])

# Spark's binaryFile layout, as delivered workbooks arrive.
WORKBOOK_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# One typed, de-duplicated daily bar per ticker and date.
BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("sma_20", T.DoubleType()),
        T.StructField("sma_50", T.DoubleType()),
        T.StructField("sma_200", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_line", T.IntegerType()),
    ]
)

# The labelled feature table.
FEATURES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("bullish_ma", T.IntegerType()),
        T.StructField("target", T.IntegerType()),
        T.StructField("volatility", T.DoubleType()),
        T.StructField("sma_50", T.DoubleType()),
        T.StructField("sma_200", T.DoubleType()),
    ]
)

# The scored test rows the dashboard reads.
PREDICTIONS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("bullish_ma", T.IntegerType()),
        T.StructField("volatility", T.DoubleType()),
        T.StructField("target", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
    ]
)

# Long financial statements.
STATEMENTS_LONG = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("period_no", T.IntegerType()),
        T.StructField("section", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("value", T.DecimalType(20, 2)),
    ]
)


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]

# The backtest: one row per calendar year.
WALK_FORWARD = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("up_share", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("roc_auc", T.DoubleType()),
    ]
)

# The forest settings that were compared.
TUNING = T.StructType(
    [
        T.StructField("trees", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("chosen", T.BooleanType()),
        T.StructField("final_auc", T.DoubleType()),
    ]
)

# What the bar store has merged: each arrival day and a hash of the files and lines it had.
MERGED_DAYS = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("stamp", T.StringType()), T.StructField("run", T.LongType())]
)
