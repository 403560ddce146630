"""Small helpers for building envelope rows and comparing results in tests."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from eventloom.sources.tables import ENVELOPE

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def envelope(spark: SparkSession, records: list[tuple], topic: str = "t") -> DataFrame:
    """Records as (key, value, partition, offset, seconds after T0); str is UTF-8 encoded."""
    def enc(x):
        return x.encode("utf-8") if isinstance(x, str) else x
    data = [(enc(k), enc(v), topic, p, o, at(s)) for k, v, p, o, s in records]
    return spark.createDataFrame(data, ENVELOPE)


def collect(df: DataFrame, *cols: str) -> list[tuple]:
    """Rows as tuples of ``cols``, sorted with nulls first."""
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is not None, v) for v in t))


_ARROW_TYPES = {
    "binary": pa.binary(), "string": pa.string(), "int": pa.int32(), "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", tz="UTC"), "boolean": pa.bool_(), "double": pa.float64(),
}


def land(df: DataFrame, path: str) -> None:
    """Write a small DataFrame as one parquet file, as a producer lands a file."""
    schema = pa.schema([pa.field(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in df.schema.fields])
    pdf = df.toPandas()
    pq.write_table(pa.Table.from_pandas(pdf, schema=schema, preserve_index=False), path)
