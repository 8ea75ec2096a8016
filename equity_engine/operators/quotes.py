"""Price-file lines to typed, de-duplicated daily bars, and checks on the feeds.

The landing table holds one row per line of every delivered price file. A
ticker arrives in several files (history snapshots that repeat and sometimes
restate bars), so the bars table keeps, for each ticker and date, the line of
the latest delivery.

Scale notes: de-duplication is one aggregation on `(ticker, date)` with a
map-side partial step, so a ticker whose history is re-sent by many feeds is
reduced before the shuffle and spread over many tasks by date; no per-ticker
group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equity_engine.functions import (
    file_name_from_path,
    parse_bar_date,
    parse_double,
    parse_long,
    ticker_from_file_name,
)
from equity_engine.schemas import PRICE_FIELDS

DOUBLE_FIELDS = ["close", "high", "low", "open", "sma_20", "sma_50", "sma_200"]

# The known header layouts of a price file (compared exactly).
KNOWN_HEADERS = [
    "Price,Close,High,Low,Open,Volume,20_SMA,50_SMA",
    "Date,Close,High,Low,Open,Volume,20_SMA,50_SMA",
    "Price,Close,High,Low,Open,Volume,20_SMA,50_SMA,200_SMA",
    "Date,Close,High,Low,Open,Volume,20_SMA,50_SMA,200_SMA",
]

# The order in which a bar's candidate lines compete: the greatest wins.
WINNER_KEY = ["file_modified", "file_path", "line_no"]

BAR_VALUES = ["open", "high", "low", "close", "volume", "sma_20", "sma_50", "sma_200"]


def with_ticker(lines: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add `file_name` and `ticker`, both taken from the file URI."""
    return lines.withColumn("file_name", file_name_from_path(path_col)).withColumn(
        "ticker", ticker_from_file_name("file_name")
    )


def strip_metadata_rows(lines: DataFrame) -> DataFrame:
    """Keep only lines whose first field is a bar date, and parse it as `date`.

    The two metadata lines under a 'Price' header ('Ticker', 'Date'), trailer
    lines and junk are dropped. Repeated dates are all kept.
    """
    return lines.withColumn("date", parse_bar_date("price")).filter(F.col("date").isNotNull())


def cast_numeric(dated: DataFrame) -> DataFrame:
    """Type the price fields of dated lines: doubles, and volume as bigint.

    Empty, 'nan' and unparsable text become null; parsing never fails.
    """
    return dated.withColumns({c: parse_double(c) for c in DOUBLE_FIELDS} | {"volume": parse_long("volume")})


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every dated line of every delivery, typed, with its ticker (null when the name gives none)."""
    typed = cast_numeric(strip_metadata_rows(with_ticker(lines)))
    return typed.withColumn("sma_200_supplied", F.col("header").endswith(",200_SMA"))


def latest_bars(typed: DataFrame) -> DataFrame:
    """One bar per `(ticker, date)`: the line of the latest delivery wins.

    Ties on `file_modified` go to the greater `file_path`, then the greater
    `line_no`. `source_file` and `source_line` name the winning line, and
    `sma_200_supplied` tells whether its file carries a 200-bar average.
    """
    payload = F.struct(*[F.col(c) for c in BAR_VALUES + ["file_path", "line_no", "sma_200_supplied"]])
    key = F.struct(*[F.col(c) for c in WINNER_KEY])
    won = (
        typed.filter(F.col("ticker").isNotNull())
        .groupBy("ticker", "date")
        .agg(F.max_by(payload, key).alias("w"))
    )
    return won.select(
        "ticker",
        "date",
        *[F.col(f"w.{c}").alias(c) for c in BAR_VALUES],
        F.col("w.file_path").alias("source_file"),
        F.col("w.line_no").alias("source_line"),
        F.col("w.sma_200_supplied").alias("sma_200_supplied"),
    )


def ingest_bars(lines: DataFrame) -> DataFrame:
    """Raw price-file lines to the de-duplicated bars table (with `sma_200_supplied`)."""
    return latest_bars(typed_lines(lines))


BAR_COLUMNS = [
    "ticker", "date", "open", "high", "low", "close", "volume",
    "sma_20", "sma_50", "sma_200", "source_file", "source_line",
]


def _is_metadata(price: Column) -> Column:
    return price.isin("Ticker", "Date")


def _is_trailer(lines: DataFrame) -> Column:
    return F.col("price").isNull() & F.greatest(*[F.col(c).isNotNull() for c in PRICE_FIELDS]).eqNullSafe(False)


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot give a usable bar, each with its first failing reason.

    Metadata and trailer lines are skipped. Reasons in order: 'no_ticker',
    'bad_date', 'no_close', 'bad_open', 'bad_range'.
    """
    checked = with_ticker(lines).filter(~F.coalesce(_is_metadata(F.col("price")), F.lit(False)) & ~_is_trailer(lines))
    parsed = checked.withColumns(
        {"d": parse_bar_date("price"), "c": parse_double("close"), "h": parse_double("high"),
         "l": parse_double("low"), "o": parse_double("open")}
    )
    c, h, l, o = (F.col(x) for x in ("c", "h", "l", "o"))
    bad_range = h.isNull() | l.isNull() | (h < l) | (o < l) | (o > h) | (c < l) | (c > h)
    reason = (
        F.when(F.col("ticker").isNull(), "no_ticker")
        .when(F.col("d").isNull(), "bad_date")
        .when(c.isNull(), "no_close")
        .when(o.isNull() | (o <= 0), "bad_open")
        .when(bad_range, "bad_range")
    )
    return parsed.select("file_path", "line_no", reason.alias("reason")).filter(F.col("reason").isNotNull())


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per delivered file: its header, whether the layout is known, and its size.

    `has_metadata` is true when line 2's first field is exactly 'Ticker';
    `data_lines` counts lines with a valid bar date. Lines are counted by path and
    header first: an aggregate that carries text would sort all lines in memory.
    """
    counted = lines.groupBy("file_path", "header").agg(
        F.max((F.col("line_no") == 2) & (F.col("price") == "Ticker")).alias("has_metadata"),
        F.count(parse_bar_date("price")).alias("data_lines"),
    )
    return counted.groupBy("file_path").agg(
        F.first("header").alias("header"),
        F.max("has_metadata").alias("has_metadata"),
        F.sum("data_lines").alias("data_lines"),
    ).select(
        "file_path",
        "header",
        F.split_part(F.col("header"), F.lit(","), F.lit(1)).alias("first_field"),
        F.col("header").endswith(",200_SMA").alias("has_200"),
        F.col("header").isin(*KNOWN_HEADERS).alias("known"),
        F.coalesce(F.col("has_metadata"), F.lit(False)).alias("has_metadata"),
        "data_lines",
    )


def price_file_tickers(lines: DataFrame) -> DataFrame:
    """One row per delivered file: its decoded name and the ticker it gives (or null)."""
    files = lines.select("file_path").distinct()
    return with_ticker(files).select("file_path", "file_name", "ticker")


def late_files(lines: DataFrame, days: int = 7) -> DataFrame:
    """Files that arrived more than `days` calendar days after their last bar."""
    per_file = (
        strip_metadata_rows(lines)
        .groupBy("file_path")
        .agg(F.max("date").alias("last_bar"), F.max("file_modified").alias("file_modified"))
    )
    out = per_file.withColumn(
        "days_late", F.datediff(F.to_date("file_modified"), F.col("last_bar")).cast("int")
    ).filter(F.col("days_late") > days)
    return with_ticker(out).select("file_path", "ticker", "last_bar", "file_modified", "days_late")


def duplicate_bar_dates(lines: DataFrame) -> DataFrame:
    """(file, date) pairs listed on two or more lines of one file, and whether those lines agree."""
    dated = strip_metadata_rows(lines)
    values = F.struct(*[F.col(c) for c in PRICE_FIELDS])
    return (
        dated.groupBy("file_path", "date")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct(values).alias("n_versions"),
        )
        .filter(F.col("n_lines") >= 2)
        .select("file_path", "date", "n_lines", (F.col("n_versions") == 1).alias("identical"))
    )


def bar_revisions(typed: DataFrame) -> DataFrame:
    """Bars whose close differs between deliveries: first and latest close and how many values were sent."""
    key = F.struct(*[F.col(c) for c in WINNER_KEY])
    return (
        typed.filter(F.col("ticker").isNotNull() & F.col("close").isNotNull())
        .groupBy("ticker", "date")
        .agg(
            F.count_distinct("close").alias("n_values"),
            F.count("*").alias("n_lines"),
            F.min_by("close", key).alias("first_close"),
            F.max_by("close", key).alias("latest_close"),
        )
        .filter(F.col("n_values") >= 2)
        .withColumn("change", F.col("latest_close") - F.col("first_close"))
    )


def ticker_line_share(typed: DataFrame) -> DataFrame:
    """Per ticker: dated lines, files and distinct bar dates, and its share of all dated lines.

    The lines are counted once, by `(ticker, date, file)`, so a ticker whose history
    is re-sent many times is reduced across many tasks before it reaches one. All
    figures come from these counts. The grand total is a scalar subquery that
    reuses their shuffle, so no task holds every ticker.
    """
    counts = typed.filter(F.col("ticker").isNotNull()).groupBy("ticker", "date", "file_path").agg(F.count("*").alias("n"))
    per_ticker = counts.groupBy("ticker").agg(
        F.sum("n").alias("lines"), F.count_distinct("date").alias("bars"), F.count_distinct("file_path").alias("files")
    )
    total = counts.select(F.sum("n")).scalar()
    return (
        per_ticker.withColumn("resend_ratio", F.col("lines") / F.col("bars"))
        .withColumn("share", F.col("lines") / total)
        .select("ticker", "lines", "files", "bars", "resend_ratio", "share")
    )
