"""Reading and typing the tab-separated dump files.

A dump folder holds one or more text files (plain or gzip-compressed), each
starting with a header line.  Lines are split on ``\\n`` only, so a stray
carriage return stays part of the last field, as the text rules require.

Files are scanned once.  The scan tags each line with its file where the line
belongs to the file's first split; the first line so tagged in a task is the
file's header and is skipped as the lines go by.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parsing import (
    field,
    parse_bool,
    parse_int,
    parse_list,
    parse_rating,
    split_fields,
)
from marquee.schemas import SCHEMAS

# Dump folder name -> catalogue table it loads.
DUMP_TABLES = {
    "basics": "title_basics",
    "ratings": "title_ratings",
    "principals": "title_principals",
    "name": "name_basics",
}


def tagged_lines(raw: DataFrame) -> DataFrame:
    """(line, starts) of a text scan: a number for the file that a split starts, else 0."""
    begins = F.col("_metadata.file_block_start") == 0
    return raw.select(
        F.col("value").alias("line"),
        F.when(begins, F.xxhash64("_metadata.file_path")).otherwise(0).alias("starts"),
    )


def _after_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of a task without the first one of every file that starts in it."""
    previous = 0
    for batch in batches:
        if batch.num_rows:
            starts = batch.column("starts").to_numpy()
            before = np.concatenate([[previous], starts[:-1]])
            previous = starts[-1]
            yield batch.select(["line"]).filter(pa.array((starts == 0) | (starts == before)))


def drop_headers(lines: DataFrame) -> DataFrame:
    """Remove line 0 of every file, and empty lines, from :func:`tagged_lines`.

    Must come before any shuffle, so that lines still follow file order.
    """
    return lines.mapInArrow(_after_headers, "line string").where(F.col("line") != F.lit(""))


def text_reader(spark: SparkSession, glob: str | None = None):
    """A text reader splitting on ``\\n`` only, over folders and sub-folders."""
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader


def read_dump_lines(
    spark: SparkSession, path: str | list[str], glob: str | None = None
) -> DataFrame:
    """Data lines of every file under ``path``: headers and empty lines removed.

    Returns a single ``line`` column.  Repeated lines are kept.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return drop_headers(tagged_lines(text_reader(spark, glob).text(paths)))


def _typed(fields: Column, table: str) -> list[Column]:
    """Typed columns of one table from the split fields of a line."""
    text = {i: field(fields, i) for i in range(len(SCHEMAS[table].fields))}
    if table == "title_basics":
        cols = [
            text[0], text[1], text[2], text[3],
            parse_bool(text[4]),
            parse_int(text[5]), parse_int(text[6]), parse_int(text[7]),
            parse_list(text[8]),
        ]
    elif table == "title_ratings":
        cols = [text[0], parse_rating(text[1]), parse_int(text[2])]
    elif table == "title_principals":
        cols = [text[0], parse_int(text[1]), text[2], text[3], text[4], text[5]]
    elif table == "name_basics":
        cols = [
            text[0], text[1],
            parse_int(text[2]), parse_int(text[3]),
            parse_list(text[4]), parse_list(text[5]),
        ]
    else:
        raise ValueError(f"unknown table {table!r}")
    schema = SCHEMAS[table]
    return [c.cast(f.dataType).alias(f.name) for c, f in zip(cols, schema.fields)]


def parse_lines(lines: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """Type data lines as rows of ``table`` under the dump text rules.

    Missing fields are NULL and surplus fields are ignored; a bad value
    becomes NULL and the rest of the row is kept.  Columns of ``lines`` named
    in ``keep`` follow behind.
    """
    fields = split_fields(F.col("line"))
    return lines.select(*_typed(fields, table), *keep)


def read_dump_table(
    spark: SparkSession, path: str | list[str], table: str, glob: str | None = None
) -> DataFrame:
    """Read one dump folder as typed rows of ``table``."""
    return parse_lines(read_dump_lines(spark, path, glob), table)


# Positions of the typed (non-text) fields of each dump, with their parser.
_TYPED_FIELDS = {
    "basics": ((4, parse_bool), (5, parse_int), (6, parse_int), (7, parse_int)),
    "ratings": ((1, parse_rating), (2, parse_int)),
    "principals": ((1, parse_int),),
    "name": ((2, parse_int), (3, parse_int)),
}


def dump_line_problems(dump_lines: DataFrame) -> DataFrame:
    """Data lines that do not fit their dump's layout, with the first problem.

    ``blank`` for an empty line, ``field_count`` for the wrong number of
    tab-separated fields, ``bad_value`` for a field other than ``\\N`` that
    its parse rule turns into NULL.
    """
    data = dump_lines.where(F.col("line_no") > 0)
    fields = split_fields(F.col("line"))
    expected = F.lit(None).cast("int")
    bad = F.lit(False)
    for dump, table in DUMP_TABLES.items():
        is_dump = F.col("dump") == F.lit(dump)
        expected = F.when(is_dump, F.lit(len(SCHEMAS[table].fields))).otherwise(expected)
        any_bad = F.lit(False)
        for position, parser in _TYPED_FIELDS[dump]:
            text = field(fields, position)
            any_bad = any_bad | (text.isNotNull() & parser(text).isNull())
        bad = F.when(is_dump, any_bad).otherwise(bad)
    problem = (
        F.when(F.col("line") == F.lit(""), F.lit("blank"))
        .when(F.size(fields) != expected, F.lit("field_count"))
        .when(bad, F.lit("bad_value"))
    )
    return data.select(
        "dump", "file_no", "line_no", problem.alias("problem")
    ).where(F.col("problem").isNotNull())
