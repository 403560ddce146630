"""Changelogs reduced to tables, and tables turned into validity intervals.

A changelog keeps the latest value per key; a deletion removes the key. The
reduction is one hash aggregation: ``max_by`` is computed partially on the map
side, so a key that holds a large share of the log is collapsed to one row per
task before the shuffle and cannot skew the reduce stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  carry: Sequence[str]) -> DataFrame:
    """One row per key: the ``carry`` columns of the row with the greatest ``order``.

    ``order`` is compared as a tuple, left to right. Deletions are not dropped
    here: carry an ``is_delete`` flag and filter after choosing the latest, or a
    deleted key would fall back to an older value.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    latest = F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*order_cols))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def profile_table(profiles: DataFrame) -> DataFrame:
    """Current profile of every user from decoded profile records.

    Invalid records and null keys are ignored, so the previous value stays.
    The latest record has the greatest (offset, partition); a deletion as the
    latest record removes the user. Columns: user_id, profile, partition,
    offset, ts.
    """
    usable = profiles.where(F.col("valid") & F.col("user_key").isNotNull())
    latest = latest_by_key(
        usable, ["user_key"], ["offset", "partition"],
        ["is_delete", "profile", "partition", "offset", "ts"],
    )
    return latest.where(~F.col("is_delete")).select(
        F.col("user_key").alias("user_id"), "profile", "partition", "offset", "ts")


def discount_table(discounts: DataFrame) -> DataFrame:
    """Current discount factor per profile key from decoded discount records.

    Keyed by the record key, not the payload's profile copy. Columns: profile,
    factor, offset, ts.
    """
    usable = discounts.where(F.col("valid") & F.col("profile_key").isNotNull())
    latest = latest_by_key(
        usable, ["profile_key"], ["offset", "partition"],
        ["is_delete", "factor", "offset", "ts"],
    )
    return latest.where(~F.col("is_delete")).select(
        F.col("profile_key").alias("profile"), "factor", "offset", "ts")


def profile_versions(profiles: DataFrame, bucket: str = "day") -> DataFrame:
    """Validity intervals of every user's profiles.

    Each key's valid records are ordered by (ts, offset); every record that is
    not a deletion becomes a version valid from its ts up to the ts of the next
    record of the key (open when there is none). A point in time t falls in the
    version with valid_from <= t < valid_to. Columns: user_id, profile,
    valid_from, valid_to, partition, offset.

    The next record is found per (user, time bucket): a window inside each
    bucket, and for a bucket's last record the first time of the user's next
    non-empty bucket, taken from a table of one row per (user, bucket). A user
    with a long history is therefore spread over as many tasks as it has
    buckets instead of being sorted in one.
    """
    usable = (profiles.where(F.col("valid") & F.col("user_key").isNotNull())
              .withColumn("_b", F.date_trunc(bucket, "ts")))
    in_bucket = Window.partitionBy("user_key", "_b").orderBy("ts", "offset", "partition")
    rows = usable.withColumn("_next", F.lead("ts").over(in_bucket))
    by_bucket = Window.partitionBy("user_key").orderBy("_b")
    starts = (usable.groupBy("user_key", "_b").agg(F.min("ts").alias("_start"))
              .withColumn("_next_start", F.lead("_start").over(by_bucket))
              .select("user_key", "_b", "_next_start"))
    return (rows.join(starts, ["user_key", "_b"])
            .where(~F.col("is_delete"))
            .select(F.col("user_key").alias("user_id"), "profile",
                    F.col("ts").alias("valid_from"),
                    F.coalesce(F.col("_next"), F.col("_next_start")).alias("valid_to"),
                    "partition", "offset"))


def consumer_positions(commits: DataFrame) -> DataFrame:
    """Current committed position of every group on every topic partition.

    The commit with the latest committed_at wins, ties going to the greater
    offset, even when it rewinds the group. Columns: group_id, topic,
    partition, committed_offset, committed_at, metadata.
    """
    latest = latest_by_key(
        commits, ["group_id", "topic", "partition"], ["committed_at", "committed_offset"],
        ["committed_offset", "committed_at", "metadata"],
    )
    return latest.select("group_id", "topic", "partition", "committed_offset",
                         "committed_at", "metadata")


def latest_fetches(pages: DataFrame) -> DataFrame:
    """The latest fetch of every url (ties to the greater fetch id), with its body.

    Columns: url, fetch_id, fetched_at, status, body, ok (status 200 with a
    body; an empty body is ok), body_chars.
    """
    latest = latest_by_key(
        pages, ["url"], ["fetched_at", "fetch_id"],
        ["fetch_id", "fetched_at", "status", "body"],
    )
    return latest.select(
        "url", "fetch_id", "fetched_at", "status", "body",
        ((F.col("status") == 200) & F.col("body").isNotNull()).alias("ok"),
        F.char_length("body").alias("body_chars"),
    )


def page_latest_fetch(pages: DataFrame) -> DataFrame:
    """The page state that pattern checks use; bodies are measured where they are read and never shuffled."""
    measured = pages.select("url", "fetch_id", "fetched_at", "status", F.char_length("body").alias("body_chars"))
    latest = latest_by_key(measured, ["url"], ["fetched_at", "fetch_id"],
                           ["fetch_id", "fetched_at", "status", "body_chars"])
    ok = (F.col("status") == 200) & F.col("body_chars").isNotNull()
    return latest.select("url", "fetch_id", "fetched_at", "status", ok.alias("ok"), "body_chars")
