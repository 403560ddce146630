"""The crawl-task job: validate requests, store tasks, publish them only once
stored, report an outcome per request; and the jobs that check, reconcile and
republish stored tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions import jsontext as J
from eventloom.operators import crawl
from eventloom.operators.decode import decode_tasks
from eventloom.session import empty_frame, path_exists
from eventloom.sources import consumers, documents, topics

TASK_TOPIC = "submitted-crawl-tasks"
TASK_TOPIC_PARTITIONS = 6
TASK_RUNNER_GROUP = "task-runner"
SUBMITTED = "task submitted"
SAVE_FAILED = "could not save task: "
TASK_FIELDS = ["id", "url", "pattern", "depth"]
RESULT_TOPIC = "crawl-results"
REPORT = "id long, url string, pattern string, depth int, status int, pages long, found array<string>"


def encode_tasks(docs: DataFrame) -> DataFrame:
    """Tasks as topic records: key is the JSON string of the decimal id (``"17"``),
    value the compact JSON object ``{"id","url","pattern","depth"}`` with a
    null depth written as null, timestamp the time of publishing. Documents
    without url or pattern are skipped.
    """
    usable = docs.where(F.col("url").isNotNull() & F.col("pattern").isNotNull())
    key = J.json_string_bytes(F.col("id").cast("string"))
    value = J.compact_json_bytes(F.struct(*[F.col(c) for c in TASK_FIELDS]))
    return usable.select(*[c for c in docs.columns], key.alias("key"), value.alias("value"),
                         F.current_timestamp().alias("timestamp"))


def published_tasks(task_log: DataFrame) -> DataFrame:
    """Task records whose value decodes (whatever their key), with position and time."""
    return decode_tasks(task_log).where(F.col("value_valid")).select(
        "partition", "offset", "ts", "task_key", *TASK_FIELDS)


def unpublished(docs: DataFrame, task_log: DataFrame) -> DataFrame:
    """Stored tasks (with url and pattern) that no published record matches.

    A match has the same id, url, pattern and depth, a null depth matching a
    null depth. Two copies of an unpublished document give two rows.
    """
    stored = docs.where(F.col("url").isNotNull() & F.col("pattern").isNotNull())
    sent = published_tasks(task_log).select(*[F.col(c).alias(f"_{c}") for c in TASK_FIELDS]).distinct()
    cond = ((stored["id"] == sent["_id"]) & (stored["url"] == sent["_url"])
            & (stored["pattern"] == sent["_pattern"]) & stored["depth"].eqNullSafe(sent["_depth"]))
    return stored.join(sent, cond, "left_anti").select(*documents.DOCUMENT_COLUMNS)


def duplicate_publications(task_log: DataFrame) -> DataFrame:
    """Tasks published more than once: copies and the first record time.

    Grouping keys treat a null depth as equal to a null depth. The count is
    aggregated partially before the shuffle.
    """
    return (published_tasks(task_log).groupBy(*TASK_FIELDS)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("ts").alias("first_ts"))
            .where(F.col("copies") > 1))


def pattern_match(docs: DataFrame, latest: DataFrame) -> DataFrame:
    """Status of every stored task with url and pattern against its page."""
    usable = docs.where(F.col("url").isNotNull() & F.col("pattern").isNotNull())
    return crawl.check_patterns(usable, latest).select("oid", "id", "url", "status", "fetch_id", "message")


def outcome_history(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Each stored task's pattern check against every fetch of its url, in fetch order.

    One row per (document, fetch of its exact url): status 200 when the fetch
    succeeded with a body containing the pattern, 404 when it succeeded
    without it, 500 when the fetch failed. Tasks whose url was never fetched
    give no row. Columns: oid, id, url, fetch_id, fetched_at, status.
    """
    usable = docs.where(F.col("url").isNotNull() & F.col("pattern").isNotNull())
    fetches = pages.select(F.col("url").alias("_url"), "fetch_id", "fetched_at",
                           F.col("status").alias("_fetch_status"), F.col("body").alias("_body"))
    joined = usable.join(fetches, usable["url"] == fetches["_url"])
    ok = (F.col("_fetch_status") == 200) & F.col("_body").isNotNull()
    status = (F.when(~ok, F.lit(500)).when(F.contains(F.col("_body"), F.col("pattern")), F.lit(200))
               .otherwise(F.lit(404)))
    return joined.select("oid", "id", "url", "fetch_id", "fetched_at", status.alias("status"))


def check_requests(validated: DataFrame, latest: DataFrame) -> DataFrame:
    """Answer raw requests directly: 400 for rejects, else the page check's status."""
    checked = crawl.check_patterns(validated.where(F.col("valid")), latest).select(
        "request_id", "status", "fetch_id")
    rejected = validated.where(~F.col("valid")).select(
        "request_id", F.lit(400).alias("status"), F.lit(None).cast("long").alias("fetch_id"))
    return checked.unionByName(rejected)


def submit(spark: SparkSession, validated: DataFrame, store_base: DataFrame, store_dir: str,
           topic_dir: str, topic_before: DataFrame | None, batch: str) -> DataFrame:
    """Store the tasks of valid requests, publish them once stored, report outcomes.

    ``validated`` is ``validate_requests`` output. The store write and the
    publish are each idempotent per ``batch``: rerunning a batch after a
    failure finishes it without writing any task twice. A failed store means
    nothing is published. Returns request_id, status, message, task_id.
    """
    tasks = crawl.create_tasks(validated)
    failure = None
    try:
        stored = documents.insert_tasks(spark, tasks, store_base, store_dir, batch)
    except documents.StoreError as exc:
        failure = f"{SAVE_FAILED}{exc}"
    else:
        try:
            topics.publish(spark, encode_tasks(stored), topic_dir, TASK_TOPIC, batch,
                           TASK_TOPIC_PARTITIONS, ["oid"], existing=topic_before)
        except topics.PublishError as exc:
            failure = f"{SAVE_FAILED}{exc}"
    ok_status = F.lit(200) if failure is None else F.lit(500)
    ok_message = F.lit(SUBMITTED) if failure is None else F.lit(failure)
    return validated.select(
        "request_id",
        F.when(F.col("valid"), ok_status).otherwise(F.col("status")).alias("status"),
        F.when(F.col("valid"), ok_message).otherwise(F.col("message")).alias("message"),
        F.when(F.col("valid"), F.col("request_id")).alias("task_id"),
    )


def unpublished_records(docs: DataFrame, task_log: DataFrame) -> DataFrame:
    """One topic record for each distinct stored task that was never published.

    ``task_log`` is the topic as it is, records appended earlier included, so
    that a rerun finds nothing.
    """
    return encode_tasks(unpublished(docs, task_log).select(*TASK_FIELDS).distinct())


def publish_tasks(spark: SparkSession, records: DataFrame, task_log: DataFrame, topic_dir: str, batch: str) -> None:
    """Append task records to the topic, whose records so far are ``task_log``."""
    topics.publish(spark, records, topic_dir, TASK_TOPIC, batch, TASK_TOPIC_PARTITIONS,
                   ["key", "value"], existing=task_log)


def read_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """The reports of all tasks crawled so far (none before the first run)."""
    if not path_exists(spark, reports_dir):
        return empty_frame(spark, REPORT)
    return spark.read.schema(REPORT).parquet(reports_dir)


def report_tasks(spark: SparkSession, tasks: DataFrame, latest: DataFrame, reports_dir: str, topic_dir: str) -> None:
    """Crawl the ``tasks`` that have no report yet; publish and report their results.

    A batch is named by its tasks. Its results are published before its reports
    become visible: a run stopped in between crawls the same tasks again, under
    the same name, and publishes nothing twice.
    """
    reported = read_reports(spark, reports_dir).select(*[F.col(c).alias(f"_{c}") for c in TASK_FIELDS])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TASK_FIELDS]
    new = tasks.distinct().join(reported, same, "left_anti").checkpoint()
    if new.isEmpty():
        return
    reports = crawl.crawl_reports(new, latest).checkpoint()
    records = reports.select(J.json_string_bytes(F.col("id").cast("string")).alias("key"),
                             J.compact_json_bytes(F.struct(*reports.columns)).alias("value"),
                             F.current_timestamp().alias("timestamp"))
    topics.publish(spark, records, topic_dir, RESULT_TOPIC, topics.content_name("crawled", new, TASK_FIELDS),
                   TASK_TOPIC_PARTITIONS, ["key", "value"])
    reports.write.mode("append").parquet(reports_dir)


def run_tasks(spark: SparkSession, task_log: DataFrame, positions: DataFrame, latest: DataFrame,
              group: str = TASK_RUNNER_GROUP) -> DataFrame:
    """Check the tasks a group has not consumed yet against the fetched pages.

    Records whose key and value decode get the page check's status;
    undecodable records get a null status. Columns: partition, offset, id,
    status, fetch_id. The caller commits the group's new positions once the
    result is written.
    """
    pending = consumers.unread(task_log, positions, group, TASK_TOPIC)
    decoded = decode_tasks(pending).select("partition", "offset", "valid", "id", "url", "pattern")
    checked = crawl.check_patterns(decoded, latest)
    return checked.select(
        "partition", "offset", "id",
        F.when(F.col("valid"), F.col("status")).alias("status"),
        F.when(F.col("valid"), F.col("fetch_id")).alias("fetch_id"),
    )
