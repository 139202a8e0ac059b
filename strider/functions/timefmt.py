"""Instant parsing and number formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant in UTC: date, 'T', time, optional 1-9 digit fraction, 'Z'.
ISO_INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"


def is_iso_instant_text(text: Column) -> Column:
    return F.coalesce(text.rlike(ISO_INSTANT_TEXT), F.lit(False))


def parse_iso_instant(text: Column) -> Column:
    """The instant written in ``text``, or null when it is not a valid ISO-8601 instant."""
    return F.when(is_iso_instant_text(text), text.try_cast("timestamp"))


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, rounded down (also before 1970)."""
    return F.floor(F.unix_micros(ts) / 1000).cast("bigint")


def to_millis_precision(ts: Column) -> Column:
    """Cut a timestamp down to whole milliseconds."""
    return F.timestamp_millis(epoch_ms(ts))


def double_text(value: Column) -> Column:
    """Shortest decimal text of a double with at least one fractional digit.

    Spark's own text form is round-trip exact but switches to scientific
    notation (``1.0E7``, ``2.5E-7``) outside [0.001, 10^7); those are
    rewritten as plain decimals by moving the point through the mantissa
    digits, so no digit is lost.
    """
    text = value.cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(text, sci, 1)
    digits = F.concat(F.regexp_extract(text, sci, 2), F.regexp_extract(text, sci, 3))
    exp = F.regexp_extract(text, sci, 4).try_cast("int")
    width = F.greatest(exp + 1, F.length(digits))
    padded = F.rpad(digits, width, "0")
    big_int = F.substring(padded, F.lit(1), exp + 1)
    big_frac = F.substring(padded, exp + 2, F.length(padded))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    big = F.concat(big_int, F.lit("."), F.when(big_frac == "", F.lit("0")).otherwise(big_frac))
    plain = F.concat(sign, F.when(exp >= 0, big).otherwise(small))
    trimmed = F.regexp_replace(F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1"), r"\.$", ".0")
    with_fraction = F.when(text.rlike(r"^-?[0-9]+$"), F.concat(text, F.lit(".0"))).otherwise(text)
    return F.when(text.rlike(sci), trimmed).otherwise(with_fraction)
