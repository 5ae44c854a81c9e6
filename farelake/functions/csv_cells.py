"""Split CSV lines into cells and cast them to their declared types.

Spark's CSV reader assumes the same column order for every file, but vendors reorder, drop and add
columns between files. Its casts are also too lenient: they accept ``1d`` as a number and ``2024``
as a timestamp. Lines are therefore read as text, and each cell must match a regex before casting.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampType,
)

from farelake.functions.values import non_empty

# Accepted formats for typed cells. Leading and trailing spaces are allowed.
INTEGER_PATTERN = r"^ *+[+-]?+[0-9]++ *+\z"
WHOLE_NUMBER_PATTERN = r"^ *+[+-]?+[0-9]++(?:\.0++)?+ *+\z"
DECIMAL_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
UTC_TIMESTAMP_PATTERN = (
    r"^ *+(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d++)?+Z?+ *+\z"
)

CELL_TYPES = (StringType, IntegralType, DoubleType, TimestampType)


@dataclass(frozen=True)
class Dialect:
    """CSV format options for a source. Quotes inside a quoted cell are escaped by doubling.

    ``columns`` gives the column order for files without a ``header``. A cell equal to
    ``null_value`` is treated as empty. ``timestamp_format`` is a Spark datetime pattern,
    interpreted as UTC unless it includes a time zone.
    """

    sep: str = ","
    quote: str = '"'
    header: bool = True
    null_value: str | None = None
    timestamp_format: str | None = None
    columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not re.fullmatch(r"([^\r\n]) (?!\1)[^\r\n]", f"{self.sep} {self.quote}"):
            raise ValueError(
                "sep and quote must be two different characters that end no line"
            )

    @property
    def implied_header(self) -> str:
        """The header line used to parse headerless files."""
        return self.sep.join(self.columns)


DEFAULT_DIALECT = Dialect()


def is_blank(text: Column) -> Column:
    """Return true if the line or cell is empty or contains only spaces."""
    return F.trim(text) == ""


def split_cells(line: Column, dialect: Dialect = DEFAULT_DIALECT) -> Column:
    """Split a line into an array of unquoted cells.

    If the line contains quotes, its delimiters are first replaced with line feeds, which cannot
    occur inside a cell.
    """
    sep = re.escape(dialect.sep)
    quote = re.escape(dialect.quote)
    # Match a delimiter and the following cell, quoted (group 1) or unquoted (group 2). Possessive
    # quantifiers prevent backtracking and stack overflows on long quoted values.
    cell_pattern = rf"{sep}(?:{quote}((?:[^{quote}]++|{quote * 2})*+){quote}(?={sep}|\z)|([^{sep}]*+))"
    delimited = F.regexp_replace(
        F.concat(F.lit(dialect.sep), line), cell_pattern, "\n$1$2"
    )
    unescaped = F.replace(delimited, F.lit(dialect.quote * 2), F.lit(dialect.quote))
    unquoted = F.split(F.substr(unescaped, F.lit(2)), "\n")
    cells = F.when(line.contains(dialect.quote), unquoted).otherwise(F.split(line, sep))
    if not dialect.null_value:
        return cells
    return F.transform(
        cells, lambda cell: F.when(cell == dialect.null_value, "").otherwise(cell)
    )


def normalize_header(header: Column, dialect: Dialect = DEFAULT_DIALECT) -> Column:
    """Return lowercase column names without spaces or underscores; empty for a blank header."""
    names = split_cells(header, dialect)
    normalized_names = F.transform(
        names, lambda name: F.lower(F.translate(name, " _", ""))
    )
    return F.when(is_blank(header), F.array()).otherwise(normalized_names)


def parse_cell(
    cell: Column, data_type: DataType, dialect: Dialect = DEFAULT_DIALECT
) -> Column:
    """Parse the cell as ``data_type``, returning null if it is empty, missing or malformed."""
    if isinstance(data_type, StringType):
        return non_empty(cell)
    if isinstance(data_type, TimestampType) and dialect.timestamp_format:
        return _parse_timestamp(F.trim(cell), dialect.timestamp_format)
    if isinstance(data_type, IntegralType):
        pattern = WHOLE_NUMBER_PATTERN
        castable = F.substring_index(cell, ".", 1)
    elif isinstance(data_type, DoubleType):
        pattern, castable = DECIMAL_PATTERN, cell
    elif isinstance(data_type, TimestampType):
        pattern = UTC_TIMESTAMP_PATTERN
        castable = F.concat(F.substring_index(F.trim(cell), "Z", 1), F.lit("Z"))
    else:
        raise ValueError(f"CSV cells cannot be read as {data_type.simpleString()}")
    return F.when(cell.rlike(pattern), castable.try_cast(data_type))


def is_unparseable(
    cell: Column, data_type: DataType, dialect: Dialect = DEFAULT_DIALECT
) -> Column:
    """Return true if the cell has a non-blank value that cannot be parsed as ``data_type``."""
    return (
        cell.isNotNull()
        & ~is_blank(cell)
        & parse_cell(cell, data_type, dialect).isNull()
    )


def _parse_timestamp(text: Column, pattern: str) -> Column:
    if re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)):
        return F.try_to_timestamp(text, F.lit(pattern))
    return F.try_to_timestamp(
        F.concat(non_empty(text), F.lit(" Z")), F.lit(f"{pattern} X")
    )
