"""Scalar column expressions.

Everything here is built from ``pyspark.sql.functions`` so it runs inside
whole-stage code generation; there are no Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double-quoted CSV field; one with doubled quotes inside is several in a row.
# A character class repeats without recursion, so fields of any length match.
_QUOTED_FIELD = r'"[^"]*"'
_WHOLE_NUMBER = r"^[+-]?[0-9]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_field_count(line) -> Column:
    """Number of comma-separated fields in a CSV line.

    Quoted fields are removed first so commas inside quotes do not count.
    """
    stripped = F.regexp_replace(_col(line), _QUOTED_FIELD, "")
    return (F.length(stripped) - F.length(F.replace(stripped, F.lit(","), F.lit(""))) + 1).cast("int")


def csv_fields(line, names: list[str]) -> Column:
    """Split a CSV line into a struct of string fields named ``names``.

    Double quotes delimit fields and a doubled quote stands for one quote
    (RFC 4180).  Surrounding spaces are kept.  Missing trailing fields come
    back NULL; use :func:`csv_field_count` to reject lines of the wrong width.
    """
    schema = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_csv(_col(line), schema, {
        "sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    })


def empty_to_null(c) -> Column:
    """NULL for an empty string, the value otherwise."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def whole_number(c, type_name: str = "int") -> Column:
    """The text as an integer of ``type_name`` if it is a whole number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_WHOLE_NUMBER), c.try_cast(type_name))


def text_to_date(c) -> Column:
    """Parse ``yyyy-MM-dd`` text strictly; NULL when it is not a real date."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def text_to_timestamp(c, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text strictly (UTC); NULL when invalid."""
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(pattern))
    if pattern == "yyyy-MM-dd HH:mm:ss":
        return F.when(c.rlike(_ISO_SECONDS), parsed)
    return parsed


def month_name(c) -> Column:
    """Full English month name (January ... December)."""
    return F.date_format(_col(c), "MMMM")


def last_four(c) -> Column:
    """Last four characters of ``'0000' || text``: zero-pads short values on the
    left and keeps the last four of long ones.  NULL stays NULL."""
    c = _col(c)
    return F.right(F.concat(F.lit("0000"), c), F.lit(4))


def ratio_percent_half_up(num, den, places: int = 2, precision: int = 5) -> Column:
    """``100 * num / den`` rounded half away from zero, exactly, as a decimal.

    Integer arithmetic on DECIMAL(38,0) avoids the intermediate rounding of
    decimal division.  NULL when ``den`` is 0 or NULL.
    """
    scale = 10 ** places
    n = _col(num).cast("decimal(38,0)") * F.lit(100 * scale)
    d = _col(den).cast("decimal(38,0)")
    whole = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.nullif(F.abs(d) * 2, F.lit(0)))
    units = whole * F.signum(n) * F.signum(d)
    return F.when(d != 0, (units.cast("decimal(38,0)") / F.lit(scale))
                  .try_cast(f"decimal({precision},{places})"))


def day_name(c) -> Column:
    """Full English weekday name (Monday ... Sunday)."""
    return F.date_format(_col(c), "EEEE")


def period_key(c) -> Column:
    """Year and month as ``yyyyMM`` text.  Filter on date ranges instead of
    this key where possible: a range reaches the Parquet scan, a formatted
    key does not."""
    return F.date_format(_col(c), "yyyyMM")


def matches_prefix(c, pattern: str) -> Column:
    """True when the text starts with a match of the regular expression
    ``pattern`` (``rlike`` alone matches anywhere)."""
    return _col(c).rlike(f"^(?:{pattern})")


def iso_time_text(col: str, zone: str = "") -> Column:
    """A time as ISO-8601 text, with milliseconds or, where it has more digits,
    microseconds.  ``zone`` is the pattern of the zone, if it is to be shown."""
    text = F.date_format(col, f"yyyy-MM-dd'T'HH:mm:ss.SSSSSS{zone}")
    return F.regexp_replace(text, r"(\.\d{3})000", "$1")
