"""Relational helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for inputs whose rows with equal keys are exact copies.

    A single aggregate keeps any one whole row (as one struct) per key. It is
    combined on the map side, so a key re-delivered many times costs one row
    per partition in the shuffle, and the generated code stays small however
    wide the row is.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    return (df.groupBy(*keys).agg(F.any_value(F.struct(*rest)).alias("_row"))
            .select(*keys, "_row.*").select(*df.columns))
