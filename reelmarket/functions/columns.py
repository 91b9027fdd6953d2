"""Helpers for building column expressions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, Row
from pyspark.sql.functions import array, col, from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, DataType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal from numbers, strings, dates or Rows of those types.

    ``F.lit`` makes several JVM calls per element. This passes all values in one call, and the
    optimizer constant-folds the JSON parsing.
    """
    elements = [value.asDict() if isinstance(value, Row) else value for value in values]
    return from_json(lit(json.dumps(elements, default=str)), ArrayType(element_type))


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap named ``select`` columns in a generator so downstream steps do not recompute them.

    Spark pushes filters below a projection by inlining its expressions. For expensive expressions
    this duplicates work and quickly generates a method too large for the JVM to compile.
    A filter on generator output cannot be pushed below the generator.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
