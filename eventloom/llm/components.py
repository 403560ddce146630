"""Connected components of a link table, in a logarithmic number of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.store import Scratch


def _state(links: DataFrame) -> tuple:
    """Count and checksum of a link table, to see whether a round changed it."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """Give every node of ``links`` (a, b) the smallest node it is connected to.

    Returns (node, component) for the nodes of links between two different
    nodes; links with a null end count as none. Each round links the larger
    neighbours of every node to its smallest neighbour, then the smaller ones,
    until only stars around the smallest nodes remain. Smallest neighbours are
    found by partial aggregation and joined back, so a node with very many
    links is split over tasks.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = scratch.keep(links, f"{name}-0")
    state, number = _state(links), 0
    while state[0]:
        number += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = scratch.keep(large.where("a <> b").distinct(), f"{name}-{number}-large")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.inline(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
        links = scratch.keep(small.where("a <> b").distinct(), f"{name}-{number}")
        before, state = state, _state(links)
        if before == state:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
