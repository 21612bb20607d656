"""Helpers for building column expressions."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def double_array_literal(values: np.ndarray) -> Column:
    """Build a double array literal of any depth from one SQL string; ``lit`` would make a JVM call per element."""

    def to_sql(array: np.ndarray) -> str:
        return (
            f"array({', '.join(map(to_sql, array))})"
            if array.ndim
            else f"double('{float(array)!r}')"
        )

    return F.expr(to_sql(values))


def quoted(name: str) -> str:
    """Quote a column name so it resolves literally, even if it contains dots or backticks, as file headers may."""
    return "`" + name.replace("`", "``") + "`"


def with_pushdown_barrier(col: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse its result instead of re-evaluating it.

    Predicate pushdown inlines projected expressions into filters, but stops at a generator.
    """
    return F.explode(F.array(col))


def with_optimizer_barrier(*col_names: str) -> Column:
    """Project columns through a generator to block predicate pushdown and hide their partitioning from the planner."""
    return F.inline(F.array(F.struct(*col_names)))
