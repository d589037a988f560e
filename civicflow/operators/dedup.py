"""Current-version selection for versioned record feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows that share key and version must be identical copies, so exact repeats
    collapse too.  This is one grouped aggregation: map-side partial
    aggregation keeps only the best row per key in each task before the
    shuffle, so a key repeated many times (or a hot key) ships one row per
    task, not all its copies.
    """
    others = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version))
    return df.groupBy(key).agg(best.alias("_row")).select(key, *[F.col("_row")[c].alias(c) for c in others])
