"""Allow or block urls by a list of canonical url rules of any length.

A rule is a host and the start of a path, such as ``example.com/ads/``; it
fits the host, all its subdomains and every path that starts with its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The filter has blocks of WORDS 64-bit words; a key sets one bit in each word of
# its block. It never grows beyond MAX_BLOCKS blocks (16 MB): a longer list only
# lets more urls through to the exact join.
WORDS, KEYS_PER_BLOCK, MAX_BLOCKS = 8, 32, 1 << 18
# Longer paths in rules are looked up by their first characters and then compared
# whole, which bounds the number of prefixes to try.
MAX_RULE_PATH = 2_000

CRAWL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://`` or for null."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    """One bit for each word of the key's block."""
    spread = F.xxhash64(key, F.lit(1))
    return [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(spread, 6 * i).bitwiseAND(63).cast("int")) for i in range(WORDS)]


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """Blocked Bloom filter of column ``key``: one row (block, w0, w1, ...) per used block."""
    bits = keys.select(_block(F.col("key"), blocks).alias("block"),
                       *[b.alias(f"w{i}") for i, b in enumerate(_bits(F.col("key")))])
    return bits.groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages`` by its ``url``.

    ``rules`` has rule (host and path) and verdict (allow or block). The
    longest fitting rule decides, of two equally long ones that with the longer
    host; a rule listed with both verdicts blocks. Urls that no rule fits,
    null and malformed ones included, have a null rule and the ``default``
    verdict. Columns of ``pages`` with these names are replaced.

    Every host suffix and path prefix that has the shape of some rule is looked
    up in the Bloom filter, and only hits reach the exact join.
    """
    cut = F.locate("/", F.concat("rule", F.lit("/")))
    listed = rules.where("rule is not null").select(
        F.translate(F.substring("rule", F.lit(1), cut - 1), UPPER, LOWER).alias("h"),
        F.substring("rule", cut, F.length("rule")).alias("p"), "rule", "verdict")
    size = F.length("h") + F.length("p")
    listed = listed.select(
        F.concat("h", F.substring("p", 1, MAX_RULE_PATH)).alias("key"), "p",
        F.struct(size.alias("size"), F.length("h").alias("host_size"), "verdict", "rule").alias("best"),
        F.size(F.split("h", r"\.")).alias("labels"), F.least(F.length("p"), F.lit(MAX_RULE_PATH)).alias("chars"))
    shapes = [tuple(r) for r in listed.select("labels", "chars").distinct().collect()]
    blocks = min(MAX_BLOCKS, listed.count() // KEYS_PER_BLOCK + 1)

    host, path = split_url(F.col("url"))
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    fitting = [F.when((F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= chars), F.concat(
        F.substring_index("host", ".", -labels), F.substring("path", 1, chars))) for labels, chars in sorted(shapes)]
    tried = judged.select("host", "path").distinct().withColumn(
        "key", F.explode(F.array_compact(F.array(*fitting)) if fitting else F.array().cast("array<string>")))
    found = tried.withColumn("block", _block(F.col("key"), blocks)).join(
        F.broadcast(bloom_blocks(listed, blocks)), "block").where(
        reduce(Column.__and__, [F.col(f"w{i}").bitwiseAND(b) != 0 for i, b in enumerate(_bits(F.col("key")))]))
    decided = found.join(listed, "key").where(F.startswith("path", "p")).groupBy("host", "path").agg(F.max("best").alias("best"))
    return judged.join(decided, ["host", "path"], "left").select(
        *[judged[c] for c in judged.columns], decided["best"]["rule"].alias("rule"),
        F.coalesce(decided["best"]["verdict"], F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the crawl's url rules on every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    rules = spark.range(1).select(F.inline(F.array(
        *[F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in CRAWL_RULES])))
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
