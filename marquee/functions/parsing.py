"""Column expressions that type the fields of a tab-separated dump line.

The dumps follow one text convention: fields split by a tab, list items by a
comma, ``\\N`` for NULL and no quoting.  Each rule below turns a malformed
value into NULL instead of failing the load, and keeps text byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARK = "\\N"
FIELD_SEP = "\t"
ITEM_SEP = ","

# A whole decimal number with an optional sign, surrounded by white space.
_WHOLE_NUMBER = r"^\s*([+-]?[0-9]+)\s*$"


def split_fields(line: Column) -> Column:
    """All tab-separated fields of a line, trailing empty fields included."""
    return F.split(line, FIELD_SEP, -1)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (from 0) as text: NULL when missing or ``\\N``."""
    value = F.get(fields, position)
    return F.when(value != F.lit(NULL_MARK), value)


def parse_int(text: Column) -> Column:
    """An optionally signed whole number within int range, else NULL.

    White space around the number is ignored, so ``' 12'`` gives 12, while
    ``'12.7'``, ``'abc'`` and ``'99999999999'`` give NULL.
    """
    digits = F.regexp_extract(text, _WHOLE_NUMBER, 1)
    return F.when(digits != F.lit(""), digits).try_cast("int")


def parse_bool(text: Column) -> Column:
    """``true``/``1`` and ``false``/``0`` in any case; NULL for anything else."""
    lowered = F.lower(text)
    return (
        F.when(lowered.isin("true", "1"), F.lit(True))
        .when(lowered.isin("false", "0"), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def parse_rating(text: Column) -> Column:
    """A decimal number rounded half up to one place, NULL if not a number.

    Values needing more than nine digits before the point overflow
    ``decimal(10,1)`` and give NULL.  No range check is applied.
    """
    return text.try_cast("decimal(10,1)")


def parse_list(text: Column) -> Column:
    """Comma-separated items as ``array<string>``.

    NULL stays NULL, an empty field is an empty list, an item ``\\N`` is a
    NULL item and empty items are kept as ``''``.
    """
    items = F.transform(
        F.split(text, ITEM_SEP, -1), lambda item: F.when(item != F.lit(NULL_MARK), item)
    )
    return F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(items)
