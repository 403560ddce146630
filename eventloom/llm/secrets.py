"""Find credentials in whole texts.

One pass of a keyword automaton finds where a secret could start; patterns are
then tried at those places only. Tokens that carry a checksum are reported only
if it is right. Runs of hexadecimal digits have no keyword and are found by a
sweep of their own.
"""

from __future__ import annotations

import functools
import re
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
# 30 random characters and the CRC-32 of them, as six digits to base 62.
CHECKED = re.compile("(?:gh[opusr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
KINDS = ["assign", "access", "hex", "checked"]  # the order of spans that start together

KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "checked": ["gho_", "ghp_", "ghu_", "ghs_", "ghr_", "npm_"],
}
ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def checksum(text: str) -> str:
    """CRC-32 of ``text`` as six digits to base 62."""
    number, digits = zlib.crc32(text.encode()), ""
    for _ in range(6):
        number, digit = divmod(number, 62)
        digits = BASE62[digit] + digits
    return digits


PATTERNS = {
    "assign": (ASSIGN, lambda m: len(m[2]) >= 6),
    "access": (ACCESS, lambda m: len(m[0]) >= 20),
    "checked": (CHECKED, lambda m: checksum(m[1]) == m[2]),
}


@functools.lru_cache(maxsize=1)
def _automaton():
    import ahocorasick
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) by start, then kind; offsets count code points, the end is exclusive.

    Matches of one kind don't overlap. Null and empty texts have none.
    """
    if not text:
        return []
    lower = text.lower()
    if len(lower) != len(text):  # a letter became two: only touch A-Z
        lower = text.translate(ASCII_LOWER)
    spans = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    done = dict.fromkeys(PATTERNS, 0)
    for last, (kind, length) in _automaton().iter(lower):
        start = last - length + 1
        pattern, valid = PATTERNS[kind]
        if start >= done[kind] and (match := pattern.match(text, start)):
            done[kind] = match.end()
            if valid(match):
                spans.append((kind, start, match.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(texts: Column) -> Column:
    """The secrets of every text: an array of (kind, start, end), see ``secret_spans``."""
    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py())]
                         for t in texts], kind)

    return search(texts)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a checksum of the uncheckable kinds' spans."""
    found = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", find_secrets(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    base = F.filter("found", lambda s: s.kind != "checked")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
