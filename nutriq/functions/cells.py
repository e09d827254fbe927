"""TSV export parsing: split lines into cells, extract the required columns and validate numbers."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

from nutriq.errors import PreconditionError
from nutriq.functions.reuse import compute_once
from nutriq.schema import FEATURES

_REQUIRED_COLUMNS = ("code", *FEATURES)
# In a cell that starts with a quote, tabs are literal until the closing quote or the end of the line.
_CELL_PATTERN = r'(?:"[^"]*+"?)?+[^\t]*+'
_QUOTED_PATTERN = r'\A"([^"]*+)"?'
# Matches an ASCII decimal with optional sign, exponent and d/f suffix, or NaN or infinity, with optional space padding.
# A plain cast would also accept hexadecimal floats and control characters.
_NUMBER_PATTERN = r"(?i)\A *+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?[df]?|inf(?:inity)?)|nan) *+\z"


def get_column_indices(header: str) -> dict[str, int]:
    """Map `code` and each feature to its index in the header line, treating hyphens as underscores."""
    names = [
        re.sub(_QUOTED_PATTERN, r"\1", cell).replace("-", "_")
        for cell in re.findall(f"\t({_CELL_PATTERN})", f"\t{header}")
    ]
    if missing := [name for name in _REQUIRED_COLUMNS if name not in names]:
        raise PreconditionError(f"the export's header lacks {', '.join(missing)}")
    return {name: names.index(name) for name in _REQUIRED_COLUMNS}


def is_blank() -> Column:
    """Return whether `line` is empty or contains only spaces and tabs."""
    return ~col("line").rlike(r"[^ \t]")


def is_record(header: str) -> Column:
    """Return whether `line` is a data row, i.e. neither blank nor equal to the header."""
    return (col("line") != header) & ~is_blank()


def cell_count() -> Column:
    """Count the cells in `line`. Tabs inside a quoted cell are not delimiters."""
    line = col("line")
    unquoted = when(
        line.contains('"'), regexp_replace(line, r'"(?<![^\t]")[^"]*+"?', "")
    ).otherwise(line)
    return octet_length(unquoted) - octet_length(replace(unquoted, lit("\t"))) + 1


def with_cells(lines_df: DataFrame, header: str) -> DataFrame:
    """Extract `code` and the seven features from `line` as string columns. Empty or missing cells become null.

    Each line is split only up to the last required cell, so any number of trailing cells is allowed.
    """
    column_indices = get_column_indices(header)
    line = col("line")
    n_cells = max(column_indices.values()) + 1
    prefix = regexp_extract(
        concat(lit("\t"), line), rf"\A(?:\t{_CELL_PATTERN}){{1,{n_cells}}}+", 0
    )
    quote_aware_cells = regexp_extract_all(prefix, lit(rf"\t({_CELL_PATTERN})"), 1)
    cells = when(line.contains('"'), quote_aware_cells).otherwise(
        split(line, "\t", n_cells + 1)
    )

    def extract_cell(index: int) -> Column:
        cell = get("cells", index)
        return nullif(
            when(
                cell.startswith('"'), regexp_replace(cell, _QUOTED_PATTERN, "$1")
            ).otherwise(cell),
            lit(""),
        )

    split_df = lines_df.select("*", compute_once(cells.alias("cells")))
    return split_df.select(
        *lines_df.columns,
        *[extract_cell(index).alias(name) for name, index in column_indices.items()],
    )


def _is_number(column: str) -> str:
    return f"{column} RLIKE r'{_NUMBER_PATTERN}'"


def malformed(*columns: str) -> Column:
    """Return whether any of the columns contains non-numeric text. Nulls do not count as malformed."""
    return expr(
        " OR ".join(
            f"({column} IS NOT NULL AND NOT {_is_number(column)})" for column in columns
        )
    )


def number(column: str, strict: bool = False) -> Column:
    """Cast the column to double. Malformed values become null, or fail the job if `strict` is set."""
    on_malformed = (
        f"raise_error('{column} is not a number: ' || {column})" if strict else "NULL"
    )
    return expr(
        f"CASE WHEN {_is_number(column)} THEN try_cast({column} AS double) WHEN {column} IS NOT NULL THEN {on_malformed} END"
    )


def cast_features(strict: bool = False) -> dict[str, Column]:
    """Return the seven feature columns cast to double, keyed by name."""
    return {feature: number(feature, strict) for feature in FEATURES}
