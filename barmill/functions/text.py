"""Helpers for parsing CSV text when headers differ between files."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    when,
)

# One cell and its trailing comma. An unclosed quote in a truncated file consumes the rest of the line.
_CELL_PATTERN = r'\G("(?:[^"]++|"")*+"[^,]*+|"(?s:.*)|[^,]*+),'
_QUOTED_CELL_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)\z'

# A stringified two-level header, such as ('Close', 'AAA'); the group captures the first level.
TWO_LEVEL_HEADER_PATTERN = r"""^\s*\(\s*['"]([^'"]*)['"]\s*,.*\)\s*$"""

# Whitespace, and the byte-order mark that some exports start with.
HEADER_PADDING = " \t\r\ufeff"


def non_empty_lines(text: Column) -> Column:
    """Split ``text`` on LF or CRLF and drop empty lines."""
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, removing enclosing quotes and unescaping doubled quotes."""
    raw_cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN), 1)
    unquoted = transform(
        raw_cells,
        lambda cell: replace(
            regexp_replace(cell, _QUOTED_CELL_PATTERN, "$1$2"), lit('""'), lit('"')
        ),
    )
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def cell_at(line: Column, index: Column) -> Column:
    """Return the cell at 0-based ``index``, or null. Unquoted lines are only split that far."""
    leading_cells = when(line.contains('"'), split_cells(line)).otherwise(
        split(line, ",", index + 2)
    )
    return get(leading_cells, index)


def normalise_header(cell: Column) -> Column:
    """Convert a header to a column name: first level only, trimmed, lower case, ``_`` for spaces."""
    name = btrim(
        regexp_replace(cell, TWO_LEVEL_HEADER_PATTERN, "$1"), lit(HEADER_PADDING)
    )
    return translate(lower(name), " ", "_")


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions; empty if none match."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )
