"""Strict parsing of text fields, as the CSV loader applies it.

Each parser returns null for text it does not accept; callers compare the
cleaned text with the parsed value to tell "empty" from "invalid".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean(col) -> Column:
    """Trim blanks; an empty field is null."""
    return F.nullif(F.trim(_c(col)), F.lit(""))


def parse_id(col) -> Column:
    """bigint from integer text only; out-of-range text gives null."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def parse_number(col) -> Column:
    """double from plain decimal text."""
    c = _c(col)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def parse_date(col) -> Column:
    """date from ``yyyy-MM-dd`` only; impossible dates give null."""
    c = _c(col)
    return F.when(
        c.rlike(DATE_TEXT),
        F.try_make_timestamp_ntz(
            F.regexp_extract(c, DATE_TEXT, 1).cast("int"),
            F.regexp_extract(c, DATE_TEXT, 2).cast("int"),
            F.regexp_extract(c, DATE_TEXT, 3).cast("int"),
            F.lit(0), F.lit(0), F.lit(0),
        ).cast("date"),
    )


def parse_timestamp(col) -> Column:
    """timestamp_ntz from ``yyyy-MM-dd HH:mm:ss`` only."""
    c = _c(col)

    def part(i: int) -> Column:
        return F.regexp_extract(c, TIMESTAMP_TEXT, i).cast("int")

    return F.when(
        c.rlike(TIMESTAMP_TEXT) & (part(6) < 60),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)),
    )


def parse_bool(col) -> Column:
    """True for exactly ``True``, false for exactly ``False``, else null."""
    c = _c(col)
    return F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))


def normalize_status(col) -> Column:
    """Trimmed, lower-cased status text with ``no-show`` spelled ``no_show``."""
    s = F.lower(F.trim(_c(col)))
    return F.when(s == "no-show", F.lit("no_show")).otherwise(s)


def sample_order_key(salt: str, key) -> Column:
    """Lower-case hex MD5 of ``salt:key``; a repeatable pseudo-random order."""
    return F.md5(F.concat(F.lit(f"{salt}:"), _c(key).cast("string")))


def full_name(first, last) -> Column:
    """``first last``, skipping a missing part."""
    return F.concat_ws(" ", _c(first), _c(last))


def titled_name(title: str, last) -> Column:
    """A form of address such as ``Dr. Lomar``."""
    return F.format_string(f"{title} %s", _c(last))


def email_address(first, last, domain: str) -> Column:
    """``first.last@domain`` in lower case."""
    return F.lower(F.concat_ws("@", F.concat_ws(".", _c(first), _c(last)), F.lit(domain)))


def round_value(col, digits: int = 2) -> Column:
    """A measurement rounded half-up to ``digits`` decimals before it is flagged."""
    return F.round(_c(col), digits)
