"""Column expressions shared by the operators."""

from marquee.functions.parsing import (
    field,
    parse_bool,
    parse_int,
    parse_list,
    parse_rating,
    split_fields,
)
from marquee.functions.years import AS_OF_YEAR, age, birth_decade, decade, year_or

__all__ = [
    "AS_OF_YEAR",
    "age",
    "birth_decade",
    "decade",
    "field",
    "parse_bool",
    "parse_int",
    "parse_list",
    "parse_rating",
    "split_fields",
    "year_or",
]
