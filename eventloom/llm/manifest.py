"""A hash tree over a dataset, which proves for every row that it belongs to it.

Rows are leaves, ordered by doc_id within their source. A row's place is not
found by sorting: bitmaps of the doc_ids of each source, merged from all tasks,
tell how many smaller ids there are. The place then says which slot of which
block a leaf fills, and each block of up to 3**7 slots is hashed on its own,
level by level; the blocks' hashes are the next round's leaves.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm.store import Scratch

ARITY = 3
BLOCK_LEVELS = 7
# Ids per bitmap, as a power of two.
BITMAP_BITS = 15
LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_hash(text: Column | None = None) -> Column:
    """The hash of a row of documents, or of that row with another ``text``.

    Every value is preceded by its size in bytes; a null value is a dash.
    """
    values = [F.col(c).cast("string") for c in LEAF_COLUMNS[:-1]] + [F.col("text") if text is None else text]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields), 256)


def places(leaves: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Number the rows of every ``group`` from 0 by ascending doc_id, which may occur once per group.

    Returns ``leaves`` with their place, and the size of each group. A place is
    the number of ids in the group's earlier bitmaps and of lower bits in its own.
    """
    bucket = F.shiftright("doc_id", BITMAP_BITS)
    bit = F.col("doc_id").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    bitmaps = scratch.keep(leaves.groupBy("group", bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
                           .withColumn("ids", F.bitmap_count("bits")), "bitmaps")
    before = Window.partitionBy("group").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    directory = bitmaps.select("group", "bucket", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    ranked = (leaves.withColumn("bucket", bucket).join(bitmaps, ["group", "bucket"])
              .join(directory, ["group", "bucket"]))
    byte = F.shiftright(bit, 3).cast("int")
    within = F.conv(F.hex(F.substring("bits", byte + 1, F.lit(1))), 16, 10).cast("int").bitwiseAND(
        F.call_function("shiftleft", F.lit(1), bit.bitwiseAND(F.lit(7)).cast("int")) - 1)
    place = F.col("first") + F.bitmap_count(F.substring("bits", F.lit(1), byte)) + F.bit_count(within)
    return (ranked.withColumn("place", place.cast("long")).drop("bucket", "bits", "ids", "first"),
            bitmaps.groupBy("group").agg(F.sum("ids").alias("leaves")))


def _numbered(names: DataFrame, scratch: Scratch) -> DataFrame:
    """Number all rows of ``names`` from 0 by their ``name``, sorted over all tasks."""
    rows = scratch.keep(names.orderBy("name").withColumn("id", F.monotonically_increasing_id()), "names")
    task = F.shiftright("id", 33)
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(task.alias("task")).agg(F.count("*").alias("n")).select(  # one row per task
        "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return (rows.withColumn("task", task).join(starts, "task")
            .withColumn("place", F.col("first") + F.col("id").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("id", "task", "first"))


def block_levels(slots: list[str], leaves: int, most: int) -> list[list[str]]:
    """A block's nodes by level, its slots first.

    ``leaves`` counts the group's nodes: if they fill one block it ends with one
    node, else after ``most`` further levels.
    """
    levels = [slots]
    whole = leaves <= ARITY ** most
    while len(levels[-1]) > 1 if whole else len(levels) <= most:
        below = levels[-1]
        levels.append([_hash("".join(below[i:i + ARITY])) for i in range(0, len(below), ARITY)])
    return levels


def sibling_path(levels: list[list[str]], slot: int) -> list[str]:
    """What to put around a slot's hash, level by level: the siblings before it, then those after it."""
    path = []
    for nodes in levels[:-1]:
        run = slot - slot % ARITY
        path += ["".join(nodes[run:slot]), "".join(nodes[slot + 1:run + ARITY])]
        slot //= ARITY
    return path


def fold(node: str, path: list[str]) -> str:
    """The root that ``node`` leads to with the siblings of ``path``."""
    for before, after in zip(path[::2], path[1::2]):
        node = _hash(before + node + after)
    return node


def _blocks(nodes: DataFrame, most: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / ARITY ** most))


def _reduce(nodes: DataFrame, most: int) -> DataFrame:
    """The hash of every block of ``nodes`` (group, place, node, leaves)."""
    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        first = rows.iloc[0]
        leaves = int(first["leaves"])
        return pd.DataFrame([{
            "group": first["group"], "place": int(first["block"]), "leaves": -(-leaves // ARITY ** most),
            "node": block_levels(rows["node"].tolist(), leaves, most)[-1][0]}])

    return _blocks(nodes, most).groupBy("group", "block").applyInPandas(
        reduce, "group string, place long, leaves long, node string")


def _descend(nodes: DataFrame, above: DataFrame, most: int, last: bool) -> DataFrame:
    """Extend the paths of blocks (``above``: group, place, path) to their nodes.

    The last step returns what the paths prove in place of the paths.
    """
    proof = "doc_id long, leaf string, proof_sha256 string, folded_root string"
    schema = f"group string, {proof}" if last else "group string, place long, path string"

    def descend(rows: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        levels = block_levels(rows["node"].tolist(), int(rows["leaves"].iloc[0]), most)
        rest = blocks["path"].iloc[0].split(",")[1:]
        found = []
        for slot, row in enumerate(rows.itertuples()):
            path = sibling_path(levels, slot) + rest
            if last:
                found.append((row.group, row.doc_id, row.node, _hash("".join(path)), fold(row.claimed, path)))
            else:
                found.append((row.group, row.place, ",".join(["", *path])))
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    parents = above.withColumnRenamed("place", "block")
    return _blocks(nodes, most).groupBy("group", "block").cogroup(parents.groupBy("group", "block")).applyInPandas(
        descend, schema)


def prove(rows: DataFrame, spark: SparkSession, block_depth: int = BLOCK_LEVELS) -> DataFrame:
    """Build the tree over ``rows`` (doc_id, source, leaf, claimed) and check each row's claimed leaf with it.

    Per source, leaves ascend by doc_id; every three neighbours become their
    hash until one node, the subroot, remains; one task hashes ``block_depth`` levels. The subroots, ordered by source
    with null first, lead to the root in the same way. Returns per row doc_id,
    leaf, subroot, root, proof_sha256 (the hash of all siblings up to the root),
    folded_root (what ``claimed`` leads to with them) and verified.

    Rows repeated in full share one leaf. Of different rows with one source and
    doc_id that with the smallest leaf is in the tree; the others, and rows
    without a doc_id, have no proof and are not verified.
    """
    scratch = Scratch(spark, "manifest")
    # A null source comes first, then the empty one.
    group = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = scratch.keep(rows.select(F.col("doc_id").cast("long"), group.alias("group"), "leaf", "claimed"), "rows")
    unique = (rows.where(F.col("doc_id").isNotNull()).groupBy("group", "doc_id")
              .agg(F.min(F.struct("leaf", "claimed")).alias("own"))
              .select("group", "doc_id", F.col("own.leaf").alias("node"), "own.claimed"))
    unique = scratch.keep(unique, "unique")
    placed, sizes = places(unique, scratch)
    rounds = [scratch.keep(placed.join(sizes, "group"), "leaves")]
    while (rounds[-1].agg(F.max("leaves")).first()[0] or 0) > 1:
        rounds.append(scratch.keep(_reduce(rounds[-1], block_depth), f"round{len(rounds)}"))
    subroots = rounds[-1].select(F.col("group").alias("name"), F.col("node").alias("subroot"))
    numbered = scratch.keep(_numbered(subroots, scratch), "subroots")
    top = [numbered.select(F.lit("").alias("group"), "place", F.col("subroot").alias("node"),
                           F.lit(numbered.count()).cast("long").alias("leaves"))]
    while (top[-1].agg(F.max("leaves")).first()[0] or 0) > 1:
        top.append(scratch.keep(_reduce(top[-1], block_depth), f"top{len(top)}"))
    last = top[-1].first()
    root = last["node"] if last else None

    paths = top[-1].select("group", "place", F.lit("").alias("path"))
    for depth in range(len(top) - 2, -1, -1):
        paths = scratch.keep(_descend(top[depth], paths, block_depth, False), f"top_paths{depth}")
    paths = (paths.join(numbered, "place")
             .select(F.col("name").alias("group"), F.lit(0).cast("long").alias("place"), "path"))
    for depth in range(len(rounds) - 2, 0, -1):
        paths = scratch.keep(_descend(rounds[depth], paths, block_depth, False), f"paths{depth}")
    proofs = _descend(rounds[0], paths, block_depth, True).join(
        numbered.select(F.col("name").alias("group"), "subroot"), "group")
    return (rows.join(proofs, ["group", "doc_id", "leaf"], "left")
            .select("doc_id", "leaf", "subroot", F.when(F.col("subroot").isNotNull(), F.lit(root)).alias("root"),
                    "proof_sha256", "folded_root",
                    F.coalesce(F.col("folded_root") == F.lit(root), F.lit(False)).alias("verified")))


def checked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document proved against the whole table's manifest, half of them with their line breaks removed."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(tampered, F.translate("text", "\n", "")).otherwise(F.col("text"))
    return prove(documents.select("doc_id", "source", leaf_hash().alias("leaf"), leaf_hash(text).alias("claimed")), spark)
