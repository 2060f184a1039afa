"""Feature preparation: imputation, category codes, dummies, seeded splits and scaling.

Fitting a transform (means, modes, level lists, deviations) is one aggregate
whose result is model-sized: a value per column, or a level list per
categorical column, the same information MLlib estimators keep on the driver.
Applying it is a column expression over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.evaluation import prefix_sums
from quarry.session import cut_lineage


def column_means(df: DataFrame, cols: list[str], missing_zero: bool = False) -> dict[str, float | None]:
    """Mean of each column over its non-NULL values (and non-zero ones if ``missing_zero``)."""
    def kept(c):
        x = F.col(c)
        return F.when(x != 0, x) if missing_zero else x
    row = df.agg(*[F.avg(kept(c)).alias(c) for c in cols]).first()
    return {c: (None if row[c] is None else float(row[c])) for c in cols}


def fill_means(df: DataFrame, means: dict[str, float | None], missing_zero: bool = False) -> DataFrame:
    """Replace NULL (and 0 if ``missing_zero``) by the given means; a column without a mean is kept."""
    out = {}
    for c, m in means.items():
        if m is None:
            continue
        x = F.col(c)
        gap = x.isNull() | (x == 0) if missing_zero else x.isNull()
        out[c] = F.when(gap, F.lit(m)).otherwise(x)
    return df.withColumns(out) if out else df


def impute_mean(df: DataFrame, cols: list[str], missing_zero: bool = False) -> DataFrame:
    """Mean imputation fitted and applied on ``df``."""
    return fill_means(df, column_means(df, cols, missing_zero), missing_zero)


def long_values(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """``(*keep, column_name, value)`` with one row per input row and column."""
    keep = keep or []
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in cols])).alias("kv")
    return df.select(*keep, pairs).select(*keep, "kv.column_name", "kv.value")


def value_frequencies(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, value, frequency)`` of every non-NULL value of each column.

    A frequent value is combined on the map side, so a value held by a third of
    all rows costs one row per partition in the shuffle.
    """
    return (long_values(df, cols).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency")))


def column_modes(df: DataFrame, cols: list[str]) -> dict[str, str | None]:
    """Most frequent non-NULL value per column; ties to the smallest value by code point."""
    freq = value_frequencies(df, cols)
    best = freq.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("frequency")).alias("f"), F.col("value").alias("v"))).alias("mode"))
    found = {r["column_name"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


def fill_modes(df: DataFrame, modes: dict[str, str | None]) -> DataFrame:
    out = {c: F.coalesce(F.col(c), F.lit(m)) for c, m in modes.items() if m is not None}
    return df.withColumns(out) if out else df


def frequency_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, value, frequency, code)``: codes 0..n-1 by falling frequency, ties by value.

    All columns' distinct values are put in one distributed order, column by column, so
    no task holds a column's whole vocabulary; a code is the distance to its column's first place.
    """
    order = F.struct("column_name", (-F.col("frequency")).alias("f"), "value")
    places = cut_lineage(prefix_sums(value_frequencies(df, cols).select("*", order.alias("place"), F.lit(1).alias("one")),
                                     "place", ["one"], descending=False))
    first = places.groupBy("column_name").agg(F.min("cum_one").alias("first"))  # one row per column
    return places.join(F.broadcast(first), "column_name").select(
        "column_name", "value", "frequency", (F.col("cum_one") - F.col("first")).cast("int").alias("code"))


def dense_codes(df: DataFrame, col: str) -> DataFrame:
    """``(col, code)``: the distinct values of a column numbered from 0 in their order, for models that take small ids only."""
    values = df.select(col).distinct().withColumn("one", F.lit(1))
    return cut_lineage(prefix_sums(values, col, ["one"], descending=False)
                       .select(col, (F.col("cum_one") - 1).cast("int").alias("code")))


def hash_split_side(key: Column, seed: int, train_share: float = 0.8) -> Column:
    """'train' or 'test' from a seeded hash of the key alone.

    Independent of row order, partitioning and repeated rows, unlike
    ``randomSplit``; the same seed always gives the same sides.
    """
    u = F.pmod(F.xxhash64(F.lit(int(seed)), key), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return F.when(u < F.lit(float(train_share)), F.lit("train")).otherwise(F.lit("test"))


def dummy_levels(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Sorted distinct non-NULL levels per column: as many as the columns that ``dummies`` makes of them."""
    levels: dict[str, list[str]] = {c: [] for c in cols}
    for r in value_frequencies(df, cols).select("column_name", "value").collect():
        levels[r["column_name"]].append(r["value"])
    return {c: sorted(v) for c, v in levels.items()}


def dummies(df: DataFrame, levels: dict[str, list[str]], keep: list[str]) -> DataFrame:
    """One 0/1 integer column ``<col>=<level>`` per level, in one projection.

    Column names ignore case but levels don't: of levels that differ in case alone,
    all but the first get their position in the list added to the name.
    """
    cols, names = [], {c.lower() for c in keep}
    for c, vals in levels.items():
        for k, v in enumerate(vals):
            name = f"{c}={v}" if f"{c}={v}".lower() not in names else f"{c}={v}#{k}"
            names.add(name.lower())
            cols.append(F.when(F.col(c) == F.lit(v), F.lit(1)).otherwise(F.lit(0)).alias(name))
    return df.select(*keep, *cols)


def zscore_columns(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """``(x - mean) / population deviation`` per column; 0 for constant columns; NULL stays NULL."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = []
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        x = F.col(c).cast("double")
        if m is None:
            out.append(x.alias(c))
        elif not s:
            out.append(F.when(x.isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((x - F.lit(float(m))) / F.lit(float(s))).alias(c))
    return df.select(*keep, *out)


def scale_columns(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """``x / sample deviation`` per column, no centring; 0 for constant columns; NULL stays NULL."""
    row = df.agg(*[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()
    out = []
    for c in cols:
        s = row[f"s_{c}"]
        x = F.col(c).cast("double")
        out.append((x / F.lit(float(s))).alias(c) if s else F.when(x.isNotNull(), F.lit(0.0)).alias(c))
    return df.select(*keep, *out)
