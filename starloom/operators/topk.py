"""Top-k reports.

``orderBy(...).limit(k)`` is planned as a take-ordered: each partition keeps
its own k best rows and only those meet in the final task.  Callers pass a
complete tie-break so the k rows are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    return df.orderBy(*order).limit(k)
