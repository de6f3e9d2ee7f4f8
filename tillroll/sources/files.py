"""Writing tables as Parquet folders and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, *, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from storage.

    Reading back cuts the lineage: later steps start from the written files,
    so a lost executor costs a re-read, not a recompute of the whole job.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
