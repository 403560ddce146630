"""Connect the members of many overlapping groups without comparing all pairs of a group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.components import connected_components
from eventloom.llm.store import Scratch


def shared_keys(entries: DataFrame) -> DataFrame:
    """The rows of ``entries`` (key, id, info) whose key several ids have, with ``first``: that key's smallest."""
    groups = entries.groupBy("key").agg(F.min(F.struct("id", "info")).alias("first"), F.max("id").alias("last"))
    return entries.join(groups.where("first.id < last"), "key").select("key", "id", "info", "first")


def _largest_parts(placed: DataFrame) -> DataFrame:
    """The keys whose ids are in several components, each with the ``largest`` of them."""
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("c"))
    return parts.groupBy("key").agg(F.max_by("component", F.struct("c", "component")).alias("largest"),
                                    F.count("*").alias("parts")).where("parts > 1")


def connect(members: DataFrame, possible: Callable[[Column, Column], Column],
            confirm: Callable[[DataFrame], DataFrame], scratch: Scratch,
            refine: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Components (node, component) of the ids in ``members``, as ``shared_keys`` gives them.

    Two ids are linked if they share a key, ``possible`` holds for their infos
    and ``confirm`` keeps their row (a, b). Every id is first compared with the
    smallest one of its key only. Where that leaves several components under a
    key, the ids outside its largest component are compared with all others of
    other components: no link between components is lost, and a group that is
    mostly connected costs a few comparisons for each member. ``refine`` may give
    the ids that are left for this (id) other keys (key, id, info), which fewer of
    them share. Any two that can be linked must then have such a key in common for
    which ``possible`` holds.
    """
    pairs = members.where((F.col("id") != F.col("first.id")) & possible(F.col("info"), F.col("first.info"))).select(
        F.col("first.id").alias("a"), F.col("id").alias("b")).distinct()
    links = scratch.keep(confirm(pairs), "first-links")
    found = connected_components(links, scratch, "first")

    placed = scratch.keep(members.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", "info", F.coalesce("component", "id").alias("component")), "placed")
    largest = _largest_parts(placed)
    if refine:
        left = placed.join(largest, "key").select("id", "component").distinct()
        placed = scratch.keep(refine(left.select("id")).join(left, "id"), "refined")
        largest = _largest_parts(placed)
    outside = placed.join(largest, "key").where("component <> largest").select(
        "key", F.col("id").alias("x"), F.col("info").alias("x_info"), F.col("component").alias("x_component"))
    pairs = outside.join(placed, "key").where(
        (F.col("component") != F.col("x_component")) & possible(F.col("info"), F.col("x_info"))).select(
        F.least("id", "x").alias("a"), F.greatest("id", "x").alias("b")).distinct()
    return connected_components(links.unionByName(scratch.keep(confirm(pairs), "other-links")), scratch, "all")
