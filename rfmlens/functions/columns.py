"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice times are stored as text; only this exact layout is a valid time.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# A typed customer number: sign, digits with single underscores between them,
# optional fraction and optional exponent (the text accepted by ``float``,
# without the non-finite spellings). Digits are ASCII after normalisation.
NUMBER_TEXT_PATTERN = (
    r"^[+-]?([0-9]+(_[0-9]+)*(\.([0-9]+(_[0-9]+)*)?)?|\.[0-9]+(_[0-9]+)*)([eE][+-]?[0-9]+(_[0-9]+)*)?$"
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that Spark treats it as missing like pandas does."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def parse_invoice_time(c: str | Column) -> Column:
    """Strict ``YYYY-MM-DD HH:MM:SS`` text to TIMESTAMP_NTZ, else null.

    The pattern check rejects other layouts (``M/D/YYYY H:MM``, ISO ``T``,
    single-digit fields); ``try_cast`` then rejects impossible calendar dates
    and times such as 30 February or hour 25. No time zone is involved.
    """
    c = col_of(c)
    return F.when(c.rlike(ISO_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def time_literal(time: dt.datetime | str | None) -> Column:
    """A given time as TIMESTAMP_NTZ. It travels as text, since Spark would move a datetime from the machine's time zone to the session's."""
    return F.lit(None if time is None else str(time)).cast("timestamp_ntz")


def price_decimal(c: str | Column) -> Column:
    """Unit price as DECIMAL(18,4); NaN becomes null."""
    return nan_to_null(c).cast("decimal(18,4)")


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` rounded down (elapsed time, not midnights)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


@lru_cache(maxsize=1)
def _unicode_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII digit.

    Built from the Unicode database by rule, so full-width and other scripts'
    digits read like ASCII ones.
    """
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def unicode_digit_map() -> tuple[str, str]:
    return _unicode_digit_map()


def normalised_number_text(c: str | Column) -> Column:
    """Trim Unicode white space and map every decimal digit to ASCII."""
    src, dst = _unicode_digit_map()
    trimmed = F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")
    return F.translate(trimmed, src, dst)


def typed_number(c: str | Column) -> Column:
    """Typed text read as a finite double, else null (not a number)."""
    norm = normalised_number_text(c)
    value = F.regexp_replace(norm, "_", "").try_cast("double")
    ok = norm.rlike(NUMBER_TEXT_PATTERN) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(ok, value)


def truncate_to_long(c: Column) -> Column:
    """Truncate toward zero to BIGINT; null outside the 64-bit range."""
    return c.try_cast("bigint")
