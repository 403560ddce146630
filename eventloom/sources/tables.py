"""Explicit schemas and readers for the topic dumps and service tables.

Nothing is inferred: every read passes its schema, so a changed file fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventloom.session import is_folder

# The record envelope. Its columns are those of Spark's Kafka source, so the
# operators work the same on a Kafka stream and on a topic dump.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

CONSUMER_OFFSETS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

CRAWL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("request_uri", T.StringType()),
])

FETCHED_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TASK_DOCUMENT = T.StructType([
    T.StructField("oid", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("depth", T.IntegerType()),
])

# Topic dumps and the topic name each one holds.
TOPIC_TABLES = {
    "order_log": "orders-by-user",
    "payment_log": "payments",
    "profile_log": "discount-profiles-by-user",
    "discount_log": "discounts",
    "speed_log": "car-speed",
    "task_log": "submitted-crawl-tasks",
}

SERVICE_TABLES = {
    "consumer_offsets": CONSUMER_OFFSETS,
    "crawl_requests": CRAWL_REQUESTS,
    "fetched_pages": FETCHED_PAGES,
    "task_store": TASK_DOCUMENT,
}


def schema_of(name: str) -> T.StructType:
    if name in TOPIC_TABLES:
        return ENVELOPE
    return SERVICE_TABLES[name]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder with its explicit schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of a tables folder as a stream.

    A table stored as a folder of part files is read from that folder; of one
    stored as single files, every file that starts with the table's name. New
    files are picked up as they land, so an upstream writer can feed either.
    """
    if is_folder(spark, table_path(tables_dir, name)):
        return read_stream_dir(spark, table_path(tables_dir, name), name, max_files_per_trigger)
    reader = spark.readStream.schema(schema_of(name)).option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(tables_dir)


def read_stream_dir(spark: SparkSession, folder: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of parquet files, all with the schema of ``name``, as a stream."""
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
