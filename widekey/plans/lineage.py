"""Lineage cutting for iterative and multi-use plans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from widekey.session import checkpoint_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    A reliable checkpoint survives the loss of executors, unlike cached or
    locally checkpointed blocks, and gives later actions one fixed copy.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
