"""Ordered string aggregation. To distribute the sort, aggregate within each chunk of a group, then across chunks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)


def concat_ordered(
    text: Column | str, separator: str, *order_by: Column | str
) -> Column:
    """Return an aggregate that joins a group's strings with `separator`, sorted by `order_by`. Nulls are skipped."""
    text = col(text) if isinstance(text, str) else text
    sortable_text = when(text.isNotNull(), struct(*order_by, text.alias("_text")))
    return array_join(sort_array(collect_list(sortable_text))["_text"], separator)
