"""Optimizer barrier that prevents an expensive expression from being evaluated more than once."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(column: Column) -> Column:
    """Wrap a column to block predicate pushdown without changing its value.

    Spark pushes a filter below a projection by inlining the projected expressions, which re-evaluates every regex
    they contain. It does not do this for generator output, and exploding a one-element array yields exactly one row.
    """
    return explode(array(column))
