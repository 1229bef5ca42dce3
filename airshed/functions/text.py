"""Validation of integer text and splitting of CSV records, JVM-side.

An integer field is valid when it is an optional ``+`` or ``-`` followed by
ASCII digits only and fits the target type.  Spark's own cast trims spaces
and accepts decimals in some modes, so the shape is checked with a regular
expression first and the range with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# A comma that is followed by an even number of double quotes lies outside
# any quoted field, so it separates two CSV fields.
# Possessive repeats keep the matcher from stacking up on long fields.
_CSV_SEPARATOR = r',(?=[^"]*+(?:"[^"]*+"[^"]*+)*+\z)'


def is_int(text: Column, type_name: str = "int") -> Column:
    """Whether ``text`` is valid integer text of the type; false for a missing text.

    Text that equals the parsed number printed back (``42``, ``-1``) is
    accepted without the regular expression; only other forms, such as
    ``+7``, ``007`` or `` 42``, pay for the shape test.
    """
    parsed = text.try_cast(type_name)
    return F.coalesce((parsed.cast("string") == text) | (parsed.isNotNull() & text.rlike(INTEGER_TEXT)), F.lit(False))


def parse_int(text: Column, type_name: str = "int") -> Column:
    """The integer value of ``text``, or null when it is not valid integer text."""
    return F.when(is_int(text, type_name), text.try_cast(type_name))


def csv_fields(line: Column) -> Column:
    """Splits one CSV record into an array of fields, removing quoting.

    Lines without a double quote take the plain ``split`` path; only quoted
    lines use the quote-aware separator.  Trailing empty fields are kept so
    the field count is exact.
    """
    quoted = F.transform(
        F.split(line, _CSV_SEPARATOR, -1),
        lambda f: F.when(
            f.rlike(r'^"[^"]*+(?:""[^"]*+)*+"\z'),
            F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def strip_one_cr(line: Column) -> Column:
    """Drops one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")
