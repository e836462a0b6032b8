"""Split CSV lines into cells and parse them.

`from_csv` needs one schema for all rows, whereas each input file has its own columns and column order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardrisk.functions.numbers import DECIMAL_PATTERN

# Matches a cell and its trailing comma: double-quoted text with inner quotes doubled, or anything up to the comma.
_CELL_PATTERN = '("(?:[^"]++|"")*+"|[^,]*+),'
_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6})?"
)


def split_cells(line: Column) -> Column:
    """Split a line into cells, preserving their quotes. Commas inside quotes are not delimiters."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_cells).otherwise(F.split(line, ","))


def unquoted(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted cell and unescape its doubled quotes."""
    inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def _extract_if_matches(cell: Column, pattern: str) -> Column:
    """Return the cell's text without any enclosing quotes if it fully matches the pattern, otherwise null."""
    return F.when(
        cell.rlike(rf'^(?:{pattern}|"{pattern}")\z'), F.btrim(cell, F.lit('"'))
    )


def parse_number_cell(cell: Column) -> Column:
    """Parse the cell as a double, or return null if it is invalid. Overflow yields infinity."""
    return _extract_if_matches(cell, DECIMAL_PATTERN).try_cast("double")


def parse_timestamp_cell(cell: Column) -> Column:
    """Parse the cell as `yyyy-MM-dd HH:mm:ss` with up to six fractional digits, or return null if it is invalid."""
    return _extract_if_matches(cell, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")
