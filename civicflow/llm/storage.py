"""Intermediate tables shared by the operators of this subpackage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civicflow.session import output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the cluster's shared checkpoint folder and read it back.

    Cuts the plan at a point that survives lost executors, so that later steps
    read the rows instead of computing them again.
    """
    path = output_dir(df.sparkSession, f"llm-{name}", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that would clash with an operator's own output."""
    taken = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])
