"""Helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a name so Spark reads it literally, even with dots. Use it for names that come from the data."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def struct_array(key_field: str, rows: Mapping[str, Mapping[str, Column]]) -> Column:
    """Build an array with one struct per entry of `rows`, with its key in `key_field`. Explode it with `F.inline`."""
    return F.array(
        *(
            F.struct(F.lit(key).alias(key_field), *alias_columns(fields))
            for key, fields in rows.items()
        )
    )


def double_array_lit(values: Iterable[float]) -> Column:
    """Return an array literal of doubles. It is a single node in the query plan, regardless of length."""
    return F.lit(np.fromiter(values, dtype=np.float64))


def numeric_array_lit(values: Iterable[float], element_type: str = "double") -> Column:
    """Return a constant array of finite numbers, sent to the JVM in one call. Suits long or frequently built arrays."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def double_array(names: Iterable[str]) -> Column:
    """Combine the named columns into one array of doubles."""
    return F.array(*map(quoted, names)).cast("array<double>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating an expensive `value` only once however often `body` references it."""
    return F.transform(F.array(value), body)[0]
