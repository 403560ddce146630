"""The three joins of the order job: as-of, replicated lookup and interval.

* The as-of join attaches the table value current at each record's time. It
  orders records and changes by time and carries the latest change along, a
  time bucket of a key at a time.
* The lookup joins a small table copied to every node. The copy is made only
  after its row count has been checked against a bound; beyond the bound the
  join falls back to a shuffle join.
* The interval join pairs same-key records at most a window apart, both ends
  inclusive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The replicated-table bound: a lookup table is copied to every node only when
# it has at most this many rows.
BROADCAST_MAX_ROWS = 1_000_000


def checked_broadcast(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``max_rows`` rows.

    Counting stops at ``max_rows + 1``, so the check costs little even when
    the table turns out to be large; a large table is joined by shuffle.
    """
    n = table.limit(max_rows + 1).count()
    return F.broadcast(table) if n <= max_rows else table


def asof_join(records: DataFrame, changes: DataFrame, key: str, ts: str, order: Sequence[str], name: str,
              moments: DataFrame | None = None, bucket: str = "day") -> DataFrame:
    """Attach to each record the latest change of its key at or before its time.

    ``changes`` has the columns ``key`` and ``ts``, the ``order`` columns, which
    decide between changes of one time, and any others. The latest change is
    added as struct ``name`` of all these columns but the key; it is null for a
    record before every change, or without a key.

    Records and changes are put in time order per (key, time bucket), and the
    latest change so far is carried along, so the work is linear and a key's
    history spreads over many tasks. What was current when a bucket began comes
    from a table of one row per (key, bucket). ``moments`` may give the records'
    keys and times, or more than those, where they are cheaper to read apart.
    """
    carried = [ts, *order, *(c for c in changes.columns if c not in (key, ts, *order))]
    begins = F.date_trunc(bucket, ts).alias("_bucket")
    changed = changes.select(key, ts, begins, F.struct(*carried).alias(name))
    rows = (records.select("*", begins, F.lit(True).alias("_is_record"))
            .unionByName(changed, allowMissingColumns=True))
    so_far = Window.partitionBy(key, "_bucket").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    current = rows.withColumn(name, F.max(name).over(so_far)).where(F.col("_is_record"))

    known = (records if moments is None else moments).select(key, begins).distinct()
    last = known.unionByName(changed.drop(ts), allowMissingColumns=True).groupBy(key, "_bucket").agg(F.max(name).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = last.select(key, "_bucket", F.max("_last").over(earlier).alias("_before")).where(F.col("_before").isNotNull())
    return (current.join(before, [key, "_bucket"], "left")
            .select(*records.columns, F.coalesce(name, "_before").alias(name)))


# The left side's time bucket, part of the interval join's key; grouping by
# it as well lets a later aggregation reuse the join's partitioning.
LEFT_BUCKET = "_lb"


def _bucket(ts: Column, width_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_seconds * 1_000_000)).cast("long")


def interval_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                  left_ts: Column, right_ts: Column, window: dt.timedelta,
                  how: str = "inner", bucketed: bool = True) -> DataFrame:
    """Pair same-key rows whose times are at most ``window`` apart, either way.

    Both ends are inclusive. Every pair is emitted: repeats on either side
    multiply. The join key is the record key plus a time bucket one window
    wide; each right row is offered to the three buckets it can match, so a
    pair is found exactly once, a hot key is split by time across tasks, and
    rows are only compared with rows of adjacent buckets instead of every row
    of their key. Streams join with ``bucketed=False``, on the key alone: their
    state then holds every row once, and a late row is dropped once.
    """
    seconds = int(window.total_seconds())
    w = F.expr(f"INTERVAL {seconds} SECONDS")
    if not bucketed:
        return left.join(right, (left_key == right_key) & right_ts.between(left_ts - w, left_ts + w), how)
    left_b = left.withColumn(LEFT_BUCKET, _bucket(left_ts, seconds))
    right_b = right.withColumn(
        "_rb", F.explode(F.sequence(_bucket(right_ts, seconds) - 1, _bucket(right_ts, seconds) + 1)))
    cond = ((left_key == right_key) & (F.col(LEFT_BUCKET) == F.col("_rb"))
            & right_ts.between(left_ts - w, left_ts + w))
    return left_b.join(right_b, cond, how)
