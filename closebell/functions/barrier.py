"""Optimization barrier that stops Spark from evaluating an expensive expression more than once per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline


def expand_struct_once(struct: Column) -> Column:
    """Expand the fields of ``struct`` into columns, evaluating it exactly once per row.

    When Spark pushes a filter through a regular projection, it inlines the projected expression at every
    reference in the predicate. Wrapping the expression in a generator blocks that pushdown.
    """
    return inline(array(struct))
