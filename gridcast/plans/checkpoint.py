"""Cutting lineage of jobs with several passes through the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridcast.session import scratch_path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and return the re-read DataFrame.

    The rows are kept as Parquet, so later steps read only the columns and row
    groups they need.  The result does not depend on executors that may be lost
    later.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
