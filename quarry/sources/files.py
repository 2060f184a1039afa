"""Readers and writers for the text formats the raw logs arrive in.

Every reader declares its schema (inference only on request), reads with
Spark's native sources so filters and column pruning reach the scan, and turns
blank or sentinel values into NULL on the way in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import NUMBER, blank_to_null
from quarry.sources.tables import CLICK_CATEGORICAL, CLICK_NUMERIC, SCHEMAS


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines (plain or gzip; gzip files do not split) as ``value``."""
    return spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = "\t",
                   encoding: str = "UTF-8") -> DataFrame:
    """Headerless delimited records with a declared schema; extra trailing fields are ignored."""
    return (spark.read.schema(schema).option("sep", sep).option("header", False).option("encoding", encoding)
            .option("mode", "PERMISSIVE").csv(path))


def read_whitespace(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Records separated by runs of spaces or tabs, as strings named ``names``."""
    parts = F.split(F.trim(F.col("value")), r"\s+", -1)
    return spark.read.text(path).select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, header: bool = True,
             null_token: str | None = None, infer: bool = False) -> DataFrame:
    """CSV with a header; ``null_token`` (such as ``?``) reads as NULL. Infers types only if asked."""
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    if null_token is not None:
        reader = reader.option("nullValue", null_token)
    return reader.csv(path)


def field_types(records: DataFrame) -> DataFrame:
    """Narrowest type and number of gaps of each text column: ``position, inferred_type, n_missing``.

    ``bigint`` if all values present are whole numbers of 64 bits, else ``double`` if all are
    numbers (NaN and infinities too), else ``string``, also for a column without values. Spaces
    and tabs around a value don't count; one then empty is missing.
    """
    cells = records.select(F.posexplode(F.array(*[F.col(f"`{c}`") for c in records.columns])).alias("position", "value"))
    cells = cells.select("position", blank_to_null("value").alias("value"))
    value = F.col("value")
    whole = F.when(value.isNotNull(), value.rlike(r"^[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull())
    number = value.rlike(rf"^(?:{NUMBER}|[+-]?(?i:nan|inf|infinity))\z")
    kind = (F.when(F.count("value") == 0, "string").when(F.every(whole), "bigint")
            .when(F.every(number), "double").otherwise("string"))
    return cells.groupBy("position").agg(kind.alias("inferred_type"), F.count_if(value.isNull()).alias("n_missing"))


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """One JSON record per line; absent keys read as NULL."""
    return spark.read.schema(schema).json(path)


def read_libsvm(spark: SparkSession, path: str, n_features: int) -> DataFrame:
    """Sparse labelled vectors (1-based indices) with a declared feature count."""
    return spark.read.format("libsvm").option("numFeatures", n_features).load(path)


def click_log_schema(n_num: int = 13, n_cat: int = 26) -> T.StructType:
    """The 40-field click TSV: label, ``n_num`` counts, ``n_cat`` hashed categories."""
    return T.StructType([T.StructField("label", T.DoubleType())]
                        + [T.StructField(f"i{i}", T.DoubleType()) for i in range(1, n_num + 1)]
                        + [T.StructField(f"c{i}", T.StringType()) for i in range(1, n_cat + 1)])


def read_click_log(spark: SparkSession, path: str) -> DataFrame:
    """Click TSV: blanks become NULL, categoricals are cleaned (edges stripped, empty -> NULL)."""
    raw = (spark.read.schema(click_log_schema()).option("sep", "\t").option("header", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return raw.select("label", *CLICK_NUMERIC, *[blank_to_null(c).alias(c) for c in CLICK_CATEGORICAL])


def read_keyed_vectors(spark: SparkSession, path: str) -> DataFrame:
    """42-field connection CSV to the label and the 38 numeric fields (symbolic fields skipped)."""
    schema = SCHEMAS["net_connections"]
    raw = read_delimited(spark, path, schema, sep=",")
    return raw.select("label", *[f.name for f in schema.fields
                                 if f.name not in ("protocol_type", "service", "flag", "label")])


def read_corpus(spark: SparkSession, dirs_by_class: dict[str, str], encoding: str = "ISO-8859-1") -> DataFrame:
    """One row per file under each class folder: ``path``, ``message`` (decoded) and ``class``."""
    frames = []
    for label, folder in sorted(dirs_by_class.items()):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
        frames.append(files.select("path", F.decode("content", encoding).alias("message"),
                                   F.lit(label).alias("class")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_csv(df: DataFrame, path: str) -> None:
    """CSV folder with a header, overwriting that folder."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_text(df: DataFrame, path: str, cols: list[str], sep: str = " ") -> None:
    """Plain text lines of the given columns joined by ``sep``."""
    df.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]).alias("value")).write.mode(
        "overwrite").text(path)
