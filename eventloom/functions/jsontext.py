"""Column expressions for strict JSON record values.

Record values are UTF-8 JSON documents written by typed codecs, so decoding
must be as strict as those codecs: one JSON object, double-quoted names and
strings, nothing but white space after it, required fields present with the
right JSON type. Spark's ``from_json`` is lenient on most of these points, so
the checks here use the variant parser (strict about quoting, leading zeros
and NaN) plus a bracket-depth check for text after the object, which the
parser ignores. Everything stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal, written without nested alternation so that very long
# strings do not exhaust the regex engine's stack.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
# A number written inside a JSON string, as some producers quote amounts.
_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
_INTEGER_TEXT = r"^-?[0-9]+\z"

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def utf8_text(raw: Column) -> Column:
    """Bytes as text, or null when the bytes are not well-formed UTF-8."""
    return F.try_validate_utf8(raw.cast("string"))


def _depth_step(c: Column) -> Column:
    return F.when(c.isin("{", "["), F.lit(1)).when(c.isin("}", "]"), F.lit(-1)).otherwise(F.lit(0))


# Bracket skeletons of objects nested at most two levels deep (arrays or
# objects inside the top-level object), the shape of almost every record.
# They are settled by one regex; deeper skeletons take the general check.
_SHALLOW_OBJECT = r"^\{(?:\[(?:\[\]|\{\})*\]|\{(?:\[\]|\{\})*\})*\}$"


def _ends_with_first_value(text: Column) -> Column:
    """True when the first top-level value of ``text`` closes at its last bracket."""
    skeleton = F.regexp_replace(F.regexp_replace(text, _STRING_LITERAL, ""), r"[^\[\]{}]", "")
    head = F.substr(skeleton, F.lit(1), F.length(skeleton) - 1)
    start = F.struct(F.lit(0).alias("d"), F.lit(True).alias("ok"))

    def step(acc: Column, c: Column) -> Column:
        d = acc["d"] + _depth_step(c)
        return F.struct(d.alias("d"), (acc["ok"] & (d > 0)).alias("ok"))

    general = F.aggregate(F.split(head, ""), start, step, lambda acc: acc["ok"])
    return F.when(skeleton.rlike(_SHALLOW_OBJECT), F.lit(True)).otherwise(general)


def json_object(text: Column) -> Column:
    """Parse text holding exactly one JSON object into a variant, else null.

    Leading and trailing white space is allowed; single quotes, text after the
    object, empty text and non-object documents give null. A repeated name
    keeps its last value.
    """
    parsed = F.try_parse_json(text)
    # With a single closing brace, at the very end, the first object can only
    # close there; other texts take the bracket-depth check.
    single_close = text.rlike(r"^[^}]*+\}[ \t\n\r]*+\z")
    closes_at_end = F.when(single_close, F.lit(True)).otherwise(
        text.rlike(r"\}[ \t\n\r]*\z") & _ends_with_first_value(text))
    ok = text.rlike(r"^[ \t\n\r]*\{") & closes_at_end & parsed.isNotNull()
    return F.when(ok, parsed)


def field(doc: Column, name: str) -> Column:
    """A top-level field of a variant object, as a variant (null when absent)."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """The JSON type name of a variant value: STRING, BIGINT, OBJECT<...>, VOID..."""
    return F.schema_of_variant(value)


def is_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == "STRING", F.lit(False))


def is_number(value: Column) -> Column:
    return F.coalesce(json_type(value).rlike(_NUMBER_TYPES), F.lit(False))


def as_string(value: Column) -> Column:
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def as_decimal_number(value: Column) -> Column:
    """A double from a JSON number or from a string holding a decimal number."""
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(is_number(value), F.try_variant_get(value, "$", "double"))
        .when(is_string(value) & text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
    )


def _whole_number(value: Column, low: int, high: int, allow_text: bool) -> Column:
    exact = F.try_variant_get(value, "$", "decimal(38,18)")
    from_number = F.when(
        is_number(value) & (exact == F.floor(exact)) & exact.between(low, high),
        exact.cast("decimal(38,0)"),
    )
    if not allow_text:
        return from_number
    text = F.try_variant_get(value, "$", "string")
    from_text = F.when(
        is_string(value) & text.rlike(_INTEGER_TEXT),
        text.try_cast("decimal(38,0)"),
    )
    whole = F.coalesce(from_number, from_text)
    return F.when(whole.between(low, high), whole)


def as_int(value: Column, allow_text: bool = False) -> Column:
    """A 32-bit whole number from a JSON number (or a string holding one)."""
    return _whole_number(value, INT_MIN, INT_MAX, allow_text).cast("int")


def as_long(value: Column, allow_text: bool = False) -> Column:
    """A 64-bit whole number from a JSON number (or a string holding one)."""
    return _whole_number(value, LONG_MIN, LONG_MAX, allow_text).cast("long")


def as_string_array(value: Column) -> Column:
    """An array of strings, or null if it is not an array of non-null strings."""
    typ = json_type(value)
    arr = F.try_variant_get(value, "$", "array<string>")
    no_nulls = F.size(F.array_compact(arr)) == F.size(arr)
    return F.when(typ.isin("ARRAY<STRING>", "ARRAY<VOID>") & no_nulls, arr)


def is_null_or_absent(value: Column) -> Column:
    """True when a field is absent or holds JSON null."""
    return value.isNull() | F.coalesce(json_type(value) == "VOID", F.lit(False))


def json_string_bytes(text: Column) -> Column:
    """UTF-8 bytes of text written as one JSON string, quotes included."""
    return F.to_json(text.cast("variant")).cast("binary")


def compact_json_bytes(struct: Column) -> Column:
    """UTF-8 bytes of a struct as compact JSON, writing null fields as null."""
    return F.to_json(struct, {"ignoreNullFields": "false"}).cast("binary")
