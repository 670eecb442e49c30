"""Alignment of element grids into wide tables.

Aligning 23 element grids is, by definition, a chain of 22 full outer joins per region
on the cell key; here it is one conditional aggregation instead: cells of every
element are grouped by their cell key and each measure is
picked out with ``max(CASE WHEN measure = m THEN value END)``. Because every
(element, issue date, lead) comes from exactly one file, this equals the outer joins,
costs one shuffle, and keeps partial aggregation map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrisk.config import CELL_KEY


def pivot_measures(
    cells: DataFrame,
    measures: Sequence[str],
    key: Sequence[str] = CELL_KEY,
    name_col: str = "measure",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Long cells ``(key.., measure, value)`` to one row per key and one column per measure.

    A key present for any measure gives a row; absent or NaN values are NULL. ``extra``
    aggregates are added to the measures.
    """
    aggs = [F.max(F.when(F.col(name_col) == m, F.col("value"))).alias(m) for m in measures]
    return cells.groupBy(*key).agg(*aggs, *extra)
