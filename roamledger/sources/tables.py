"""Declared schemas of the raw feeds and reference tables, and readers that apply them.

Feeds are read with a declared all-text schema so that typing and cleaning stay the jobs' work,
and so that a scan never infers types from a sample. Each feed row carries ``source_file`` and
``row_no``, which give every "first row wins" rule a deterministic order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


_LINEAGE = [T.StructField("source_file", T.StringType(), True), T.StructField("row_no", T.LongType(), True)]

RAW_SCHEMAS: dict[str, T.StructType] = {
    "usage_raw": T.StructType(_text("sim_id", "area", "usage_kb", "ts") + _LINEAGE),
    "subscription_raw": T.StructType(_text("sim_id", "package", "status", "start_ts", "end_ts") + _LINEAGE),
    "order_export": T.StructType(
        _text("channel", "status", "invoice", "order_ts", "product_type", "sku", "product_name", "price", "sim_id")
        + _LINEAGE
    ),
    "shopee_settlement": T.StructType(_text("invoice", "status", "sku", "revenue") + _LINEAGE),
    "tokopedia_settlement": T.StructType(_text("invoice", "sku", "revenue") + _LINEAGE),
    "legacy_order": T.StructType(_text("invoice", "sim_id", "sku", "order_date") + _LINEAGE),
    "manual_price": T.StructType(_text("invoice", "sim_id", "final_price", "note") + _LINEAGE),
}

DIMENSION_SCHEMAS: dict[str, T.StructType] = {
    "destination_map": T.StructType(
        [
            T.StructField("dest", T.StringType(), True),
            T.StructField("position", T.IntegerType(), True),
            T.StructField("patterns", T.ArrayType(T.StringType()), True),
            T.StructField("grp", T.StringType(), True),
            T.StructField("region", T.StringType(), True),
            T.StructField("region_group", T.StringType(), True),
            T.StructField("regions", T.ArrayType(T.StringType()), True),
            T.StructField("force_include", T.BooleanType(), True),
        ]
    ),
    "mcc_map": T.StructType(_text("mcc", "country")),
    "roaming_rate": T.StructType(
        [T.StructField("country", T.StringType(), True), T.StructField("cny_per_gb", T.DoubleType(), True)]
    ),
    "manual_rate": T.StructType(
        [T.StructField("dest", T.StringType(), True), T.StructField("cny_per_gb", T.DoubleType(), True)]
    ),
    "sku_alias": T.StructType(_text("dest", "alias_dest")),
}

SCHEMAS = {**RAW_SCHEMAS, **DIMENSION_SCHEMAS}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, dir).usage_raw``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
