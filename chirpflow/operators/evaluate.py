"""Compute expensive derived columns exactly once per row.

Catalyst pushes a filter below the projection that defines its columns by
substituting their expressions, and it does not share common parts of
expressions that contain lambdas.  A filter on a parsed field would
therefore parse the record again, once for the filter and once for the
projection.

``derive`` evaluates the derived columns inside a zero-or-one-row
``inline`` generator.  Generated columns are a barrier: filters that use
them stay above the generator, and later expressions read the computed
values instead of re-evaluating them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def derive(
    df: DataFrame,
    keep_columns: Sequence[str],
    derived: Mapping[str, Column],
    where: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """``keep_columns`` plus ``derived`` columns, each evaluated once per row.

    ``where``, if given, receives the row of derived values as a struct
    (``row["name"]``) and drops rows for which it is not true; it runs on
    the computed values too.
    """
    row = F.struct(*[column.alias(name) for name, column in derived.items()])
    rows = F.array(row)
    if where is not None:
        rows = F.filter(rows, lambda r: F.coalesce(where(r), F.lit(False)))
    return df.select(*keep_columns, F.inline(rows))
