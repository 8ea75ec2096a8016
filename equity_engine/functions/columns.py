"""Column expressions shared by the jobs.

Every function here returns a `Column` built from Spark's own SQL functions,
so the work stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File-name suffix of a per-ticker price file.
PRICE_FILE_SUFFIX = "_technicals.csv"

# A bar date as delivered: four-digit year, two-digit month and day.
BAR_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white-space characters trimmed from text fields: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def file_name_from_path(path: str | Column) -> Column:
    """The last segment of a file URI, after '/' or '\\', percent-decoded.

    A literal '+' stays '+': it is escaped before decoding, because URL
    decoding would otherwise turn it into a space. A malformed escape keeps the
    raw segment.
    """
    segment = F.substring_index(F.substring_index(_col(path), "/", -1), "\\", -1)
    escaped = F.replace(segment, F.lit("+"), F.lit("%2B"))
    return F.when(segment.contains("%"), F.coalesce(F.try_url_decode(escaped), segment)).otherwise(segment)


def ticker_from_file_name(file_name: str | Column) -> Column:
    """Ticker of a price file: the name before a final '_technicals.csv'.

    Case-sensitive; null when the name does not end with the suffix or nothing
    precedes it. Case, spaces, '&' and '+' are kept.
    """
    name = _col(file_name)
    stem = F.length(name) - F.lit(len(PRICE_FILE_SUFFIX))
    return F.when(name.endswith(PRICE_FILE_SUFFIX) & (stem > 0), F.left(name, stem))


def ticker_from_path(path: str | Column) -> Column:
    """Ticker taken from a price file's URI (see `ticker_from_file_name`)."""
    return ticker_from_file_name(file_name_from_path(path))


def parse_bar_date(price: str | Column) -> Column:
    """The bar date of a price line, or null for metadata and junk lines.

    The trimmed text must have the exact form yyyy-MM-dd and be a real
    calendar date.
    """
    s = strip_ws(price)
    return F.when(s.rlike(BAR_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def parse_double(c: str | Column) -> Column:
    """Text to double; empty, 'nan' and unparsable text give null, never NaN.

    A cast would also take a number with a type suffix (`10d`, `10f`) or a
    hexadecimal one (`0x1p3`). The text is parsed in one place only, as Spark
    would parse it anew wherever the expression repeats it.
    """
    v = F.nanvl(_col(c).try_cast("double"), F.lit(None).cast("double"))
    suffixed = F.lower(F.right(F.rtrim(_col(c)), F.lit(1))).isin("d", "f")
    return F.when(~suffixed & ~F.contains(F.lower(_col(c)), F.lit("x")), v)


def parse_long(c: str | Column) -> Column:
    """Text to a 64-bit integer; anything else gives null."""
    return _col(c).try_cast("bigint")


def volatility(high: str | Column, low: str | Column, open_: str | Column) -> Column:
    """One bar's range relative to its open, (high - low) / open.

    Null when any input is null, open is 0, or the result would not be a finite
    number. This is a range ratio, not a standard deviation.
    """
    o = _col(open_)
    ratio = F.try_divide(_col(high) - _col(low), F.when(o != 0, o))
    return F.when(F.abs(ratio) < F.lit(float("inf")), ratio)


def risk_score(vol: str | Column) -> Column:
    """The volatility in percent, unbounded."""
    return _col(vol) * F.lit(100.0)


def direction_label(close: str | Column, next_close: str | Column) -> Column:
    """1 when the next close is strictly higher, 0 when not, null if either is null."""
    return (_col(next_close) > _col(close)).cast("int")


def bullish_flag(sma_short: str | Column, sma_long: str | Column) -> Column:
    """1 while the short average is strictly above the long one, else 0; null if either is null."""
    return (_col(sma_short) > _col(sma_long)).cast("int")
