"""Right-closed value bands.

A band ``(lo, hi]`` is labelled ``"{lo+1}-{hi}"`` except the first, which is
``"0-{hi}"``; values above the last edge get ``"{last}+"``; anything else
(zero, negatives, null) gets no band. So with ten-year edges 10 falls in
``0-10`` and 10.5 in ``11-20``. ``Bucketizer`` and ``width_bucket`` are
closed on the left and cannot express this.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_labels(edges: list[float]) -> list[str]:
    labels = []
    for i in range(1, len(edges)):
        lo, hi = edges[i - 1], edges[i]
        start = 0 if i == 1 else int(lo) + 1
        labels.append(f"{start}-{int(hi)}")
    labels.append(f"{int(edges[-1])}+")
    return labels


def right_closed_band(c: Column | str, edges: list[float]) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    labels = band_labels(edges)
    expr = None
    for i in range(1, len(edges)):
        cond = (col > F.lit(edges[i - 1])) & (col <= F.lit(edges[i]))
        expr = F.when(cond, F.lit(labels[i - 1])) if expr is None else expr.when(cond, F.lit(labels[i - 1]))
    return expr.when(col > F.lit(edges[-1]), F.lit(labels[-1]))


def ten_year_band(c: Column | str, top: int = 100) -> Column:
    """Ten-year bands ``0-10`` ... ``91-100`` and ``100+``."""
    return right_closed_band(c, [float(e) for e in range(0, top + 1, 10)])
