"""Decoders from the record envelope to typed rows.

Each decoder keeps one row per record (a ``valid`` flag and, where records can
be malformed, an ``error`` text) so that a job can route bad records to a
rejects table instead of losing them. With ``raw=True`` a decoder also keeps
the record's topic and undecoded bytes for that table. All checks are JVM
expressions, so the decoders are map-only stages inside whole-stage code
generation and work unchanged on streaming inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions import jsontext as J

RAW_COLUMNS = ["topic", "raw_key", "raw_value"]


def _settle(decoded: DataFrame) -> DataFrame:
    """Return the decoded rows through a one-row generator per record.

    Filters on a decoder's output (``valid``, keys) would otherwise be pushed
    below the decoding projection with every check copied into them: the JSON
    work would run twice and the copied expressions grow too large for the JIT
    to compile. Catalyst does not push filters on generated columns below the
    generator, so the checks run once, inside the decoding stage.
    """
    return decoded.select(F.inline(F.array(F.struct(*decoded.columns))))


def _first_error(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check, or null when all pass."""
    return F.coalesce(*[F.when(failed, F.lit(message)) for failed, message in checks])


def _keep(name: str) -> Column:
    """A decoded field, nulled unless the whole record is valid."""
    return F.when(F.col("valid"), F.col(name))


def _raw(raw: bool) -> list[Column]:
    """The record's topic and undecoded bytes, kept for rejects tables."""
    if not raw:
        return []
    return [F.col("topic"), F.col("key").alias("raw_key"), F.col("value").alias("raw_value")]


def _raw_names(raw: bool) -> list[str]:
    return list(RAW_COLUMNS) if raw else []


def _with_doc(log: DataFrame) -> DataFrame:
    """Add the value's text (null unless UTF-8) and its parsed JSON object."""
    return (log.withColumn("_text", J.utf8_text(F.col("value")))
               .withColumn("_doc", J.json_object(F.col("_text"))))


def _value_checks() -> list[tuple[Column, str]]:
    return [
        (F.col("_text").isNull(), "value is not UTF-8 text"),
        (F.col("_doc").isNull(), "value is not one JSON object"),
    ]


def decode_orders(log: DataFrame, raw: bool = False) -> DataFrame:
    """Order records: ``{"orderId", "user", "products": [...], "amount"}``.

    Null values are tombstones and give no row. ``amount`` may be a JSON number
    or a string holding a decimal number; unknown fields are ignored.
    """
    d = _with_doc(log.where(F.col("value").isNotNull())).select(
        "partition", "offset",
        F.col("key").cast("string").alias("user_key"),
        F.col("timestamp").alias("ts"),
        "_text", "_doc", *_raw(raw),
        J.as_string(J.field(F.col("_doc"), "orderId")).alias("_order_id"),
        J.as_string(J.field(F.col("_doc"), "user")).alias("_user"),
        J.as_string_array(J.field(F.col("_doc"), "products")).alias("_products"),
        J.as_decimal_number(J.field(F.col("_doc"), "amount")).alias("_amount"),
    )
    error = _first_error(
        *_value_checks(),
        (F.col("_order_id").isNull(), "orderId is missing or not a string"),
        (F.col("_user").isNull(), "user is missing or not a string"),
        (F.col("_products").isNull(), "products is missing or not an array of strings"),
        (F.col("_amount").isNull(), "amount is missing or not a number"),
    )
    d = d.withColumn("error", error).withColumn("valid", F.col("error").isNull())
    return _settle(d.select(
        "partition", "offset", "user_key", "ts",
        _keep("_order_id").alias("order_id"),
        _keep("_user").alias("user_id"),
        _keep("_products").alias("products"),
        _keep("_amount").alias("amount"),
        "valid", "error", *_raw_names(raw),
    ))


def decode_payments(log: DataFrame, raw: bool = False) -> DataFrame:
    """Payment records: ``{"orderId", "status"}``, both required strings.

    Null values are tombstones and give no row; status is kept exactly as
    written.
    """
    d = _with_doc(log.where(F.col("value").isNotNull())).select(
        "partition", "offset",
        F.col("key").cast("string").alias("order_key"),
        F.col("timestamp").alias("ts"),
        "_text", "_doc", *_raw(raw),
        J.as_string(J.field(F.col("_doc"), "orderId")).alias("_order_id"),
        J.as_string(J.field(F.col("_doc"), "status")).alias("_status"),
    )
    error = _first_error(
        *_value_checks(),
        (F.col("_order_id").isNull(), "orderId is missing or not a string"),
        (F.col("_status").isNull(), "status is missing or not a string"),
    )
    d = d.withColumn("error", error).withColumn("valid", F.col("error").isNull())
    return _settle(d.select(
        "partition", "offset", "order_key", "ts",
        _keep("_order_id").alias("order_id"),
        _keep("_status").alias("status"),
        "valid", "error", *_raw_names(raw),
    ))


def decode_profiles(log: DataFrame, raw: bool = False) -> DataFrame:
    """Profile changelog records, whose values are plain text.

    A null value deletes the user's profile. Text is kept exactly, including
    empty text, case and spaces; bytes that are not UTF-8 are invalid.
    """
    text = J.utf8_text(F.col("value"))
    is_delete = F.col("value").isNull()
    valid = is_delete | text.isNotNull()
    return _settle(log.select(
        "partition", "offset",
        F.col("key").cast("string").alias("user_key"),
        F.col("timestamp").alias("ts"),
        text.alias("profile"),
        is_delete.alias("is_delete"),
        valid.alias("valid"),
        F.when(~valid, F.lit("value is not UTF-8 text")).alias("error"),
        *_raw(raw),
    ))


def decode_discounts(log: DataFrame, raw: bool = False) -> DataFrame:
    """Discount changelog records: ``{"profile", "amount"}``.

    ``amount`` is a price multiplier taken as given (no range check). A null
    value deletes the profile's discount.
    """
    d = _with_doc(log).select(
        "partition", "offset",
        F.col("key").cast("string").alias("profile_key"),
        F.col("timestamp").alias("ts"),
        F.col("value").isNull().alias("is_delete"),
        "_text", "_doc", *_raw(raw),
        J.as_string(J.field(F.col("_doc"), "profile")).alias("_profile"),
        J.as_decimal_number(J.field(F.col("_doc"), "amount")).alias("_factor"),
    )
    error = F.when(~F.col("is_delete"), _first_error(
        *_value_checks(),
        (F.col("_profile").isNull(), "profile is missing or not a string"),
        (F.col("_factor").isNull(), "amount is missing or not a number"),
    ))
    d = d.withColumn("error", error).withColumn("valid", F.col("error").isNull())
    return _settle(d.select(
        "partition", "offset", "profile_key", "ts",
        _keep("_profile").alias("profile"),
        _keep("_factor").alias("factor"),
        "is_delete", "valid", "error", *_raw_names(raw),
    ))


def _boxed_int(raw_bytes: Column) -> Column:
    """The ``n`` of ``{"value": n}`` bytes, n a whole 32-bit number; else null."""
    doc = J.json_object(J.utf8_text(raw_bytes))
    return J.as_int(J.field(doc, "value"), allow_text=True)


def decode_speeds(log: DataFrame, raw: bool = False) -> DataFrame:
    """Car-speed records, whose key and value are ``{"value": n}`` objects.

    ``n`` is a whole 32-bit number, written as a number or as a string holding
    one; speeds are not range-checked. A null value passes through as a
    deletion and leaves validity to the key.
    """
    d = log.select(
        "partition", "offset", F.col("timestamp").alias("ts"),
        F.col("key").isNull().alias("_key_null"),
        F.col("value").isNull().alias("_value_null"),
        _boxed_int(F.col("key")).alias("car_id"),
        _boxed_int(F.col("value")).alias("speed"),
        *_raw(raw),
    )
    error = _first_error(
        (F.col("_key_null"), "null key"),
        (F.col("car_id").isNull(), "key is not a {\"value\": int} object"),
        (~F.col("_value_null") & F.col("speed").isNull(), "value is not a {\"value\": int} object"),
    )
    d = d.withColumn("error", error).withColumn("valid", F.col("error").isNull())
    return _settle(d.select("partition", "offset", "ts", "car_id", "speed", "valid", "error",
                            *_raw_names(raw)))


_TASK_KEY = r'^[ \t\n\r]*"(-?[0-9]+)"[ \t\n\r]*\z'


def decode_tasks(log: DataFrame, raw: bool = False) -> DataFrame:
    """Crawl-task records: the key is the task id as a JSON string (``"17"``),
    the value ``{"id", "url", "pattern", "depth"}`` with ``depth`` optional.

    Returns every record with ``valid`` (key and value decode), ``error`` and
    ``value_valid`` (the value decodes, whatever the key); the task fields are
    kept whenever the value decodes. ``strict`` fails on any invalid record.
    A key that disagrees with ``id`` is not an error.
    """
    key_text = J.utf8_text(F.col("key"))
    d = _with_doc(log).select(
        "partition", "offset", F.col("timestamp").alias("ts"),
        F.col("key").isNull().alias("_key_null"),
        F.col("value").isNull().alias("_value_null"),
        "_text", "_doc", *_raw(raw),
        F.when(key_text.rlike(_TASK_KEY), F.regexp_extract(key_text, _TASK_KEY, 1)).alias("_key"),
        J.field(F.col("_doc"), "id").alias("_idv"),
        J.as_string(J.field(F.col("_doc"), "url")).alias("_url"),
        J.as_string(J.field(F.col("_doc"), "pattern")).alias("_pattern"),
        J.field(F.col("_doc"), "depth").alias("_depthv"),
    )
    d = d.withColumn("_id", J.as_long(F.col("_idv"))).withColumn("_depth", J.as_int(F.col("_depthv")))
    key_error = _first_error(
        (F.col("_key_null"), "null key"),
        (F.col("_key").isNull() | F.col("_key").try_cast("long").isNull(),
         "key is not a JSON string holding a task id"),
    )
    value_error = _first_error(
        (F.col("_value_null"), "null value"),
        *_value_checks(),
        (F.col("_id").isNull(), "id is missing or not a 64-bit whole number"),
        (F.col("_url").isNull(), "url is missing or not a string"),
        (F.col("_pattern").isNull(), "pattern is missing or not a string"),
        (~J.is_null_or_absent(F.col("_depthv")) & F.col("_depth").isNull(),
         "depth is not a 32-bit whole number"),
    )
    d = (d.withColumn("_key_error", key_error).withColumn("_value_error", value_error)
          .withColumn("error", F.coalesce(F.col("_key_error"), F.col("_value_error")))
          .withColumn("valid", F.col("error").isNull())
          .withColumn("value_valid", F.col("_value_error").isNull()))
    in_value = F.col("value_valid")
    return _settle(d.select(
        "partition", "offset", "ts",
        F.when(F.col("_key_error").isNull(), F.col("_key")).alias("task_key"),
        F.when(in_value, F.col("_id")).alias("id"),
        F.when(in_value, F.col("_url")).alias("url"),
        F.when(in_value, F.col("_pattern")).alias("pattern"),
        F.when(in_value, F.col("_depth")).alias("depth"),
        "valid", "error", "value_valid", *_raw_names(raw),
    ))


def rejects(decoded: DataFrame) -> DataFrame:
    """Invalid records of a decoder run with ``raw=True``, in the rejects layout."""
    return decoded.where(~F.col("valid")).select(
        "topic", "partition", "offset", "raw_key", "raw_value", "ts",
        F.col("error").alias("reason"),
    )


def strict(decoded: DataFrame, what: str) -> DataFrame:
    """Valid rows only, failing the whole job on the first invalid row.

    The check is a filter that raises inside the task, so it is evaluated for
    every row that is read; a write of the result therefore either commits
    every row or fails and leaves no output. Whether it fails depends only on
    the input, not on partitioning or order.
    """
    failure = F.raise_error(F.concat(
        F.lit(f"invalid {what} record at partition "), F.col("partition").cast("string"),
        F.lit(" offset "), F.col("offset").cast("string"), F.lit(": "), F.col("error"),
    ))
    return decoded.where(F.coalesce(F.when(~F.col("valid"), failure), F.lit(True)))
