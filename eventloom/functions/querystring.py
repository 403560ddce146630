"""Column expressions for raw request lines such as ``/crawl?url=...&pattern=...``.

The query is the text after the first ``?``, split on ``&`` into
``name=value`` pairs; names and values are percent-decoded as UTF-8 with ``+``
meaning a space. Everything is a JVM expression over arrays of structs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REPLACEMENT_CHAR = "�"


def _decode(raw: Column) -> Column:
    """Percent-decode ``raw``; null on a bad escape or bytes that are not UTF-8."""
    decoded = F.try_url_decode(raw)
    # The decoder substitutes U+FFFD for escapes that do not form UTF-8; such a
    # value is malformed unless the character was really there.
    lost_bytes = (decoded.contains(_REPLACEMENT_CHAR)
                  & ~raw.contains(_REPLACEMENT_CHAR)
                  & ~F.upper(raw).contains("%EF%BF%BD"))
    return F.when(~F.coalesce(lost_bytes, F.lit(False)), decoded)


def query_pairs(request_line: Column) -> Column:
    """ARRAY<STRUCT<name, value, ok>> of a request line's query parameters.

    ``name`` and ``value`` are decoded (value is empty text when there is no
    ``=``); ``ok`` is false when the value has a bad escape. A name with a bad
    escape is kept as null and so matches no parameter.
    """
    at = F.instr(request_line, "?")
    query = F.when(at > 0, F.substr(request_line, at + 1, F.length(request_line)))
    parts = F.filter(F.split(query, "&"), lambda p: p != "")

    def pair(p: Column) -> Column:
        eq = F.instr(p, "=")
        name_raw = F.when(eq > 0, F.substr(p, F.lit(1), eq - 1)).otherwise(p)
        value_raw = F.when(eq > 0, F.substr(p, eq + 1, F.length(p))).otherwise(F.lit(""))
        value = _decode(value_raw)
        return F.struct(_decode(name_raw).alias("name"), value.alias("value"),
                        value.isNotNull().alias("ok"))

    return F.transform(parts, pair)


def parameter(pairs: Column, name: str) -> Column:
    """STRUCT<count, value, ok> for one parameter: how often it occurs and its first value."""
    matches = F.filter(pairs, lambda p: p["name"] == name)
    first = F.get(matches, 0)
    return F.struct(F.coalesce(F.size(matches), F.lit(0)).alias("count"), first["value"].alias("value"),
                    first["ok"].alias("ok"))
