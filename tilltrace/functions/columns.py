"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def switch(col_name: str, cases: Mapping[object, object]) -> Column:
    """Build a CASE WHEN that maps values of `col_name` to expressions or literals, or to null if none match."""
    column = F.col(col_name)
    case_expr = F.when(F.lit(False), None)
    for value, result in cases.items():
        case_expr = case_expr.when(column == value, result)
    return case_expr
