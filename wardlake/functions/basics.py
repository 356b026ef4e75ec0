"""Basic predicates and conversions used by the other column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, coalesce, explode, lit, when

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_non_empty(col: ColumnOrName) -> Column:
    """Return true if the string is neither null nor empty. The result is never null."""
    return coalesce(as_column(col) != "", lit(False))


def is_blank(col: ColumnOrName) -> Column:
    """Return true if the string is empty or contains only whitespace."""
    return ~as_column(col).rlike(r"(?U)\S")


def zero_if_null(col: ColumnOrName) -> Column:
    return coalesce(col, lit(0))


def length_or_zero(col: ColumnOrName) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return zero_if_null(array_size(col)).cast("long")


def evaluate_once(col: ColumnOrName) -> Column:
    """Stop the optimizer from inlining and recomputing an expression in later filters. Use as a top-level column."""
    return explode(array(col))


def first_matching_label(conditions: dict[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr
