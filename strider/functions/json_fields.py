"""Column expressions that read loosely typed JSON payloads.

Producers write numbers either bare (``12``, ``12.0``, ``1e3``) or quoted
(``"12"``).  Payloads are therefore parsed with every field as text: Spark's
JSON reader keeps the literal text of a number in a string field, so one set of
checks covers both spellings, and a value that is not a number (``true``,
``{...}``, ``"abc"``) stays visible instead of silently turning into null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt"

# A decimal number, optionally signed, with optional fraction and exponent.
NUMBER_TEXT = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def text_schema(fields: Sequence[str]) -> T.StructType:
    """All-text schema for the given payload fields plus the corrupt-record slot."""
    return T.StructType(
        [T.StructField(name, T.StringType(), True) for name in fields]
        + [T.StructField(CORRUPT_FIELD, T.StringType(), True)]
    )


def is_object(payload: Column, parsed: Column) -> Column:
    """True when the payload is one well-formed JSON object and nothing else."""
    return payload.rlike(r"^\s*\{") & parsed.isNotNull() & parsed[CORRUPT_FIELD].isNull()


def is_number_text(text: Column) -> Column:
    return F.coalesce(text.rlike(NUMBER_TEXT), F.lit(False))


def number_value(text: Column) -> Column:
    """A JSON number or numeric string as double; null when it is neither."""
    return F.when(is_number_text(text), F.trim(text).try_cast("double"))


def whole_number_value(text: Column) -> Column:
    """A JSON integer, whole-valued number or string holding one, as bigint.

    Integers are read exactly (all 64 bits), also with a fraction of zeros;
    ``1.2e1`` is read through a decimal of 18 places.  Anything fractional or
    out of range is null.  Spark's JSON reader passes a bare number with a
    fraction or exponent on as a double, so one above 2^53 may have lost digits
    before it gets here; a quoted one has not.
    """
    plain = F.regexp_extract(text, r"^\s*([-+]?[0-9]+)(?:\.0*)?\s*$", 1)
    dec = F.when(text.rlike("[eE]"), F.trim(text).try_cast("decimal(38,18)"))
    whole = F.when(dec == F.floor(dec), dec.try_cast("bigint"))
    return F.when(is_number_text(text), F.coalesce(F.when(plain != "", plain).try_cast("bigint"), whole))


def with_parsed(df: DataFrame, payload: str, fields: Sequence[str], name: str = "_j") -> DataFrame:
    """Add column ``name``: ``payload`` parsed once as a JSON object of text fields.

    The payload is read as an array of one object, so text after the object
    makes it malformed.  The parsed array is produced by a one-element
    ``explode``.  Filters on values derived from it then stop above that step
    instead of being pushed below it, where the optimizer would copy the whole
    parser into every field reference of the filter and parse each payload
    many times.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}
    parsed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), T.ArrayType(text_schema(fields)), options)
    objects = F.col("_objects")
    return df.withColumn("_objects", F.explode(F.array(parsed))).withColumn(name, F.when(F.size(objects) == 1, objects[0])).drop("_objects")
