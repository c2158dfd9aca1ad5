"""Cutting lineage between the phases of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from latewing.session import checkpoint_root


def cut(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read from there on.

    Later phases then neither repeat the work nor depend on executors that may be lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
