"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The comparison start date used when a caller gives none.
DEFAULT_START_DATE = "2015-01-01"

# The stake whose growth the investment operators report.
DEFAULT_STAKE = 100.0

# Unicode White_Space characters: tab through carriage return, space, next line,
# no-break space, ogham space mark, en quad through hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space. Written with \x{...} escapes, which Java and RE2 both read.
WHITE_SPACE_CLASS = (
    r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_TRIM_PATTERN = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def date_text(value) -> str:
    """A start date as ``YYYY-MM-DD`` text; accepts ``date`` or text."""
    if isinstance(value, (_dt.date, _dt.datetime)):
        return value.strftime("%Y-%m-%d")
    text = str(value)
    _dt.date.fromisoformat(text)
    return text


def trade_date(bar_time: str | Column = "bar_time") -> Column:
    """The exchange-local trading date written in the first ten characters.

    The UTC offset that follows is ignored on purpose: reading the text as an
    instant and converting it to another zone would move bars of exchanges east
    of that zone to the previous day.
    """
    col = F.col(bar_time) if isinstance(bar_time, str) else bar_time
    return F.to_date(F.substring(col, 1, 10), "yyyy-MM-dd")


def bar_time_on_or_after(start_date, bar_time: str = "bar_time") -> Column:
    """``trade_date(bar_time) >= start_date`` written on the raw text column.

    The bar time starts with the ten-character date, so comparing the whole
    text with the date text is the same test. Unlike the derived date it is a
    plain column comparison, which Parquet readers can use to skip row groups.
    """
    return F.col(bar_time) >= F.lit(date_text(start_date))


def trimmed_upper(col: str | Column) -> Column:
    """Text trimmed of leading and trailing Unicode white space, upper cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, _TRIM_PATTERN, ""))


def normalized_ticker(col: str | Column) -> Column:
    """A typed symbol as users mean it: trimmed of Unicode white space and upper
    cased; empty text becomes null."""
    trimmed = trimmed_upper(col)
    return F.when(trimmed != "", trimmed)


def usable(close: str | Column = "close") -> Column:
    """A close that analyses can use: neither null nor NaN. Zero is usable."""
    c = F.col(close) if isinstance(close, str) else close
    return c.isNotNull() & ~F.isnan(c)


def pct_change(first: Column, last: Column) -> Column:
    """``(last - first) / first * 100`` in double precision, null when first is 0."""
    return F.try_divide(last - first, first) * F.lit(100.0)


def scaled_ratio(numerator: Column, denominator: Column, scale) -> Column:
    """``numerator / denominator * scale``, null when the denominator is 0."""
    return F.try_divide(numerator, denominator) * F.lit(float(scale))


def fixed2(value: Column) -> Column:
    """A double rounded half to even on its exact binary value, two decimals and
    no thousands separator: 2.675 gives ``2.67`` and -0.004 gives ``-0.00``."""
    return F.translate(F.format_number(value, 2), ",", "")


def percent_text(value: Column) -> Column:
    """``fixed2`` followed by a percent sign."""
    return F.concat(fixed2(value), F.lit("%"))


def plain_decimal(value: Column) -> Column:
    """The shortest decimal that reads back to the same double, written without
    an exponent and with at least one fractional digit (``12.0``, ``0.00001``).

    Spark already prints the shortest digits; only its scientific form
    (``1.0E7``, ``1.2E-5``) needs the decimal point moved.
    """
    text = value.cast("string")
    negative = F.startswith(text, F.lit("-"))
    body = F.regexp_replace(text, "^-", "")
    mantissa = F.substring_index(body, "E", 1)
    exponent = F.substring_index(body, "E", -1).cast("int")
    int_part = F.substring_index(mantissa, ".", 1)
    frac_part = F.substring_index(mantissa, ".", -1)
    digits = F.concat(int_part, frac_part)
    point = F.length(int_part) + exponent
    n_digits = F.length(digits)
    shifted = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n_digits,
              F.concat(digits, F.repeat(F.lit("0"), point - n_digits), F.lit(".0")))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."),
                            F.substring(digits, point + 1, n_digits)))
    )
    # drop leading zeros of the integer part and trailing zeros of the fraction
    tidy = F.regexp_replace(F.regexp_replace(shifted, r"^0+(?=\d)", ""), r"(\.\d*?[0-9])0+$", "$1")
    plain = F.when(F.contains(text, F.lit("E")),
                   F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), tidy)
                   ).otherwise(text)
    return F.when(value.isNotNull(), plain)


def thousands(value: Column) -> Column:
    """A whole number with comma thousands separators (``3,000,000,000,000``)."""
    return F.format_number(value, 0)


def na(text: Column) -> Column:
    """Display text, or ``N/A`` where the value is missing."""
    return F.coalesce(text, F.lit("N/A"))
