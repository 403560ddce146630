"""Document fingerprints that tell which paragraphs two versions don't share.

A fingerprint is an invertible Bloom lookup table of the text's paragraph
digests. Two of them are subtracted cell by cell, which cancels what both texts
have; peeling the rest recovers the digests that differ. If they are too many
for the fingerprints, larger tables are made of the same digests, one row per
cell, and peeled for all texts together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.store import Scratch

# A paragraph is a line, cut every PARAGRAPH_CHARS characters.
PARAGRAPH_CHARS = 128
# A table has PARTS parts of SLOTS cells; every digest is in one cell of each part.
PARTS, SLOTS = 3, 8
# The low bits of a digest are a checksum of the others: a cell that holds one digest proves it.
CHECK_BITS = 20
CHECK = (1 << CHECK_BITS) - 1
# Rounds of peeling: of a fingerprint, and of a larger table, which takes one part a round.
ROUNDS, PART_ROUNDS = 8, 18
TABLE = "struct<cells:array<bigint>,found:array<bigint>>"


def _checked(digest: Column) -> Column:
    """``digest`` with its low bits replaced by the checksum of the rest."""
    body = digest.bitwiseAND(~CHECK)
    return body.bitwiseOR(F.xxhash64(body).bitwiseAND(CHECK))


def _slot(digest: Column, part: Column | int, slots: Column | int) -> Column:
    """The cell of ``part`` that holds ``digest``; ``slots`` is a power of two."""
    part = F.lit(part) if isinstance(part, int) else part
    return F.xxhash64(digest, part).bitwiseAND(slots - 1)


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs; null and empty texts have none."""
    paragraphs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[^\n]{{1,{PARAGRAPH_CHARS}}}"), F.lit(0))
    return F.array_distinct(F.transform(paragraphs, lambda p: _checked(F.xxhash64(p))))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once for all its uses."""
    return F.transform(F.array(value), use)[0]


def _toggle(cells: Column, digests: Column) -> Column:
    """Add digests to a fingerprint's cells, or take them away if they are there."""
    parts = []
    for part in range(PARTS):
        placed = F.transform(digests, lambda d: F.struct(_slot(d, part, SLOTS).alias("slot"), d.alias("digest")))
        own = F.slice(cells, part * SLOTS + 1, SLOTS)
        parts.append(_with(placed, lambda placed: F.transform(own, lambda cell, i: F.aggregate(
            placed, cell, lambda sum, p: F.when(p["slot"] == i, sum.bitwiseXOR(p["digest"])).otherwise(sum)))))
    return F.concat(*parts)


def lookup_table(digests: Column) -> Column:
    """The cells of a text's fingerprint: each is the exclusive or of the digests in it."""
    return _toggle(F.array_repeat(F.lit(0).cast("long"), PARTS * SLOTS), digests)


def fingerprint(table: Column) -> Column:
    """The text form of a fingerprint: its cells as hexadecimal numbers."""
    return F.array_join(F.transform(table, lambda cell: F.hex(cell)), ".")


def peel(a: Column, b: Column) -> Column:
    """The digests that only one of two fingerprints holds; null if they are too many to recover.

    Each round takes the digests that are alone in a cell out of all their cells.
    """
    def once(table: Column, _: Column) -> Column:
        alone = F.array_distinct(F.filter(table["cells"], lambda c: (c != 0) & (c == _checked(c))))
        return _with(alone, lambda alone: F.when(F.size(alone) == 0, table).otherwise(F.struct(
            _toggle(table["cells"], alone).alias("cells"), F.concat(table["found"], alone).alias("found")).cast(TABLE)))

    difference = F.struct(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)).alias("cells"),
                          F.array().cast("array<bigint>").alias("found")).cast(TABLE)
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), difference, once, lambda table: F.when(
        ~F.exists(table["cells"], lambda c: c != 0), table["found"]))


def peel_larger(pairs: DataFrame, growth: int = 1) -> DataFrame:
    """Recover the digests that occur once in the ``digests`` of a pair (row, kind), from a table of its size.

    Returns row, kind, differing (how many were recovered) and whole (whether
    nothing is left). Cells are rows; the tasks that hold a pair's digests peel
    its table. A round takes the digests that are alone in a cell of one part out
    of the other parts, so none is taken out twice; they stay as rows below 0.
    """
    slots = F.pow(F.lit(2), F.ceil(F.log2(F.size("digests") * growth / 2))).cast("long")
    key = ["row", "kind", "slots"]
    place = lambda d, part: _slot(d, part, F.col("slots")) + part * F.col("slots")
    cells = (pairs.repartition("row").select("row", "kind", F.greatest(slots, F.lit(SLOTS)).alias("slots"),
                                             F.explode("digests").alias("d"))
             .select(*key, "d", F.explode(F.array(*[place(F.col("d"), part) for part in range(PARTS)])).alias("cell"))
             .groupBy(*key, "cell").agg(F.bit_xor("d").alias("d")).where("d <> 0"))
    for turn in range(PART_ROUNDS):
        part = turn % PARTS
        alone = ((F.col("cell") >= part * F.col("slots")) & (F.col("cell") < (part + 1) * F.col("slots"))
                 & (F.col("d") == _checked(F.col("d"))))
        found = -1 - F.shiftrightunsigned("d", 1)
        others = [place(F.col("d"), other) for other in range(PARTS) if other != part]
        cells = (cells.select(*key, "d", F.explode(F.when(alone, F.array(found, *others)).otherwise(F.array("cell"))).alias("cell"))
                 .groupBy(*key, "cell").agg(F.bit_xor("d").alias("d")).where("d <> 0"))
    return cells.groupBy("row", "kind").agg(F.count_if(F.col("cell") < 0).alias("differing"),
                                            (F.count_if(F.col("cell") >= 0) == 0).alias("whole"))


def likeness(rows: DataFrame, others: list[str], scratch: Scratch) -> DataFrame:
    """Compare the digests ``a`` of every row with those of other columns by their fingerprints.

    Returns the row numbers ``row`` and, for each column of ``others``, near_
    and its name: shared paragraphs as a part of all, from 0 to 1, and 1 for two
    texts without any. ``rows`` also has the fingerprint of each column, table_
    and its name.
    """
    recovered = [F.size(peel(F.col("table_a"), F.col(f"table_{o}"))) for o in others]
    kinds = [F.struct(F.lit(o).alias("kind"), F.when(n >= 0, n).alias("differing"), F.concat("a", o).alias("digests"))
             for o, n in zip(others, recovered)]
    pairs = scratch.keep(rows.select("row", F.inline(F.array(*kinds))).select(
        "row", "kind", F.size("digests").alias("size"), "differing",
        F.when(F.col("differing").isNull(), F.col("digests")).alias("digests")), "pairs")
    done, left, growth = pairs.where("differing is not null").select("row", "kind", "differing"), pairs.where("differing is null"), 1
    while True:
        tried = scratch.keep(peel_larger(left.select("row", "kind", "digests"), growth), f"tried{growth}")
        done = done.unionByName(tried.where("whole").select("row", "kind", "differing"))
        missed = tried.where("not whole").select("row", "kind")
        if missed.isEmpty():
            break
        left, growth = left.join(missed, ["row", "kind"], "left_semi"), growth * 2
    # Pairs whose digests all cancelled have no cells at all.
    near = 1 - F.coalesce("differing", F.lit(0)) / F.greatest("size", F.lit(1))
    return pairs.select("row", "kind", "size").join(done, ["row", "kind"], "left").groupBy("row").agg(
        *[F.max(F.when(F.col("kind") == o, near)).alias(f"near_{o}") for o in others])


def with_next_text(documents: DataFrame, spark: SparkSession) -> DataFrame:
    """Add ``next_text``: the text of the next row by descending doc_id; the last row has the first one's.

    Rows with one doc_id follow each other by text, null doc_ids come last.
    Rows are dealt to ranges of doc_id; the first row of each range is also
    sent to the range before, so that texts are shuffled once and no task
    orders the whole table. Returns doc_id, text and next_text.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0]
    number = F.lit(0)
    if cuts:
        bounds = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))])
        number = F.coalesce(F.size(F.filter(bounds, lambda c: c < F.col("doc_id"))), F.lit(0))
    dealt = rows.withColumn("range", number)
    firsts = dealt.where("doc_id is not null").groupBy("range").agg(F.max("doc_id")).orderBy(F.desc("range")).collect()
    before = dict(zip([r[1] for r in firsts], [firsts[-1][0], *[r[0] for r in firsts]])) if firsts else {}
    guest = F.element_at(F.create_map(*[F.lit(x).cast(t) for pair in before.items() for x, t in zip(
        pair, ("long", "int"))]), F.col("doc_id")) if before else F.lit(None).cast("int")
    if not firsts:  # only null ids: one range, whose first row follows its last
        return rows.withColumn("next_text", F.col("text"))
    places = F.array_compact(F.array(
        F.struct(F.col("range"), F.lit(False).alias("guest")),
        F.when(guest.isNotNull(), F.struct(guest.alias("range"), F.lit(True).alias("guest")))))
    order = "partition by place.range order by place.guest, doc_id desc nulls last, text"
    return dealt.select("doc_id", "text", F.explode(places).alias("place")).select(
        "doc_id", "text", "place", F.expr(f"lead(text) over ({order})").alias("next_text")).where(
        "not place.guest").select("doc_id", "text", "next_text")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, which ends with the next document's start.

    The last half of each text (rounded down) is replaced by as many characters
    of the next document, or all it has. Reports how alike the fingerprints of
    the text and its edited version, and of the text and the next one, are.
    """
    scratch = Scratch(spark, "fingerprints")
    documents = with_next_text(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark)
    text, following = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    half = F.floor(F.length("t") / 2).cast("int")
    versions = documents.select("doc_id", text.alias("t"), following.alias("next")).withColumn(
        "edited", F.concat(F.substring("t", F.lit(1), F.length("t") - half), F.substring("next", F.lit(1), half)))
    rows = scratch.keep(versions.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.length("t").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), paragraph_digests(F.col("t")).alias("a"),
        paragraph_digests(F.col("edited")).alias("edited"), paragraph_digests(F.col("next")).alias("next")), "rows")
    tables = rows.withColumns({f"table_{c}": lookup_table(F.col(c)) for c in ("a", "edited", "next")})
    near = likeness(tables, ["edited", "next"], scratch)
    return rows.join(near, "row").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(lookup_table(F.col("a"))).alias("fingerprint"),
        fingerprint(lookup_table(F.col("edited"))).alias("edited_fingerprint"), "near_edited", "near_next")
