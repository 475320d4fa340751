"""Declared schemas of the warehouse tables and a lazy table set.

Every job reads its inputs with these schemas instead of inferring them, so a
file that drifts from the declared schema fails at read time rather than producing
quietly different results.  Reads are plain Parquet scans: Catalyst prunes the
columns a job does not use and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_GEO = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

SCHEMAS: dict[str, T.StructType] = {
    "customer_data": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
    ]),
    "customer_address": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
    ]),
    "customer_survey": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("tag_id", T.LongType()),
        T.StructField("is_active", T.BooleanType()),
    ]),
    "supplier_info": T.StructType([
        T.StructField("supplier_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("supplier_city", T.StringType()),
        T.StructField("supplier_state", T.StringType()),
    ]),
    "us_cities": T.StructType([
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("state_abbr", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("geo_location", _GEO),
    ]),
    "recipe_tags": T.StructType([
        T.StructField("tag_id", T.LongType()),
        T.StructField("tag_property", T.StringType()),
    ]),
    "nutrition": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("ingredient_name", T.StringType()),
        T.StructField("calories", T.LongType()),
        T.StructField("total_fat", T.StringType()),
    ]),
    "recipe": T.StructType([
        T.StructField("recipe_id", T.LongType()),
        T.StructField("recipe_name", T.StringType()),
        T.StructField("minutes", T.LongType()),
        T.StructField("submitted", T.DateType()),
        T.StructField("tag_list", T.ArrayType(T.StringType())),
        T.StructField("ingredients", T.ArrayType(T.StringType())),
        T.StructField("description", T.StringType()),
    ]),
    "website_activity": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("event_details", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "supplier_capacity": T.StructType([
        T.StructField("supplier_id", T.LongType()),
        T.StructField("max_customers", T.LongType()),
    ]),
    "event_visitor": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("visitor_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one warehouse table from ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """The warehouse tables, read lazily from a folder or given as DataFrames.

    ``Tables(spark, "/data/warehouse")`` reads ``/data/warehouse/<name>.parquet``;
    ``Tables(spark, frames={"customer_data": df, ...})`` wraps DataFrames the
    caller already has (for tests or other storage).
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._frames = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self.data_dir is None:
                raise KeyError(f"table {name} was not provided")
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]


def as_tables(spark: SparkSession, source: "str | Tables") -> Tables:
    """Accept either a folder of Parquet tables or a ready ``Tables`` set."""
    # JSON texts may repeat a key; that doesn't make them invalid.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if isinstance(source, Tables):
        return source
    return Tables(spark, source)
