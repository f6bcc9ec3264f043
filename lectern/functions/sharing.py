"""Prevent expensive expressions from being evaluated more than once per row.

The optimizer inlines a column's expression into pushed-down predicates and Python UDF arguments. This is harmless
for arithmetic but expensive for document parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def projection_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so that it cannot be inlined. It is evaluated even if unused."""
    return F.explode(F.array(expr))
