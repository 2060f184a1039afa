"""Explicit schemas and typed readers for the raw input tables.

Every reader declares its schema instead of inferring it, so a missing or
retyped column fails at planning time rather than deep inside a job, and the
Parquet scan reads only the columns a job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The classic click log: a label, 13 integer counts and 26 hashed categories.
CLICK_NUMERIC = [f"i{i}" for i in range(1, 14)]
CLICK_CATEGORICAL = [f"c{i}" for i in range(1, 27)]

# The 38 numeric fields of a 42-field connection record, in record order.
CONNECTION_NUMERIC = [
    "duration", "src_bytes", "dst_bytes", "land", "wrong_fragment", "urgent", "hot",
    "num_failed_logins", "logged_in", "num_compromised", "root_shell", "su_attempted",
    "num_root", "num_file_creations", "num_shells", "num_access_files", "num_outbound_cmds",
    "is_host_login", "is_guest_login", "count", "srv_count", "serror_rate", "srv_serror_rate",
    "rerror_rate", "srv_rerror_rate", "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate",
    "dst_host_count", "dst_host_srv_count", "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate", "dst_host_serror_rate",
    "dst_host_srv_serror_rate", "dst_host_rerror_rate", "dst_host_srv_rerror_rate",
]
_CONNECTION_DOUBLES = {
    "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate", "same_srv_rate",
    "diff_srv_rate", "srv_diff_host_rate", "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate", "dst_host_serror_rate",
    "dst_host_srv_serror_rate", "dst_host_rerror_rate", "dst_host_srv_rerror_rate",
}

# The eight housing features and the label, in file order.
HOUSING_FEATURES = [
    "longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms",
    "population", "households", "median_income",
]
HOUSING_LABEL = "median_house_value"


def _fields(*specs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in specs])


L, D, S, TS, B = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType(), T.BooleanType()

SCHEMAS: dict[str, T.StructType] = {
    "ad_impressions": _fields(
        ("impression_id", L), ("event_time", TS), ("logged_at", TS), ("label", D),
        *[(c, D) for c in CLICK_NUMERIC], *[(c, S) for c in CLICK_CATEGORICAL],
    ),
    "item_ratings": _fields(("user_id", L), ("item_id", L), ("rating", D), ("rated_at", TS)),
    "catalog_titles": _fields(
        ("item_id", L), ("title", S), ("release_date", S), ("genres", T.ArrayType(S)),
    ),
    "weather_readings": _fields(
        ("station", S), ("obs_day", S), ("kind", S), ("value", L), ("m_flag", S),
        ("q_flag", S), ("s_flag", S), ("obs_hhmm", S),
    ),
    "product_reviews": _fields(
        ("review_id", L), ("reviewer_id", S), ("item_code", S), ("reviewer_name", S),
        ("helpful", T.ArrayType(L)), ("review_text", S), ("overall", D), ("summary", S),
        ("unix_review_time", L), ("review_time", S),
    ),
    "net_connections": _fields(
        ("duration", L), ("protocol_type", S), ("service", S), ("flag", S),
        *[(c, D if c in _CONNECTION_DOUBLES else L) for c in CONNECTION_NUMERIC[1:]],
        ("label", S),
    ),
    "homes": _fields(
        ("district_id", L), *[(c, D) for c in HOUSING_FEATURES], (HOUSING_LABEL, D),
        ("ocean_proximity", S),
    ),
    "mail_messages": _fields(("message_id", L), ("path", S), ("folder", S), ("raw", S)),
    "applicants": _fields(
        ("applicant_id", L), ("years_experience", L), ("employed", S), ("previous_employers", L),
        ("education", S), ("top_tier_school", S), ("interned", S), ("hired", S),
    ),
    "point_lines": _fields(
        ("line_id", L), ("batch_no", L), ("arrived_at", TS), ("stream", S), ("line", S),
    ),
    "documents": _fields(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
    "socket_lines": _fields(("line_id", L), ("batch_no", L), ("received_at", TS), ("value", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference)."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail early, naming the columns, if an input lacks any expected field."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns: {', '.join(missing)}")
    return df
