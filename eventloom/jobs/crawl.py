"""Jobs over crawl requests, the task store, the task topic and fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.jobs.common import Run
from eventloom.operators import changelog, crawl
from eventloom.operators.decode import decode_tasks, strict
from eventloom.plans import crawl as plan
from eventloom.sources import consumers, documents, topics

TASK_LOG_COLUMNS = ["partition", "offset", "ts", "task_key", "id", "url", "pattern", "depth"]

# DuckDB statements of what some of these jobs return, over the tables
# registered as views under their own names; the tests compare the jobs with them.
PAGE_LATEST_FETCH_SQL = """
SELECT url, fetch_id, timezone('UTC', fetched_at) AS fetched_at, status,
       (status = 200 AND body IS NOT NULL) AS ok, CAST(length(body) AS INTEGER) AS body_chars
FROM fetched_pages
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

TASKS_FIND_BY_ID_SQL = """
SELECT oid, id, url, pattern, depth FROM task_store WHERE id = 1
"""

TASKS_FOR_URLS_SQL = """
SELECT oid, id, url, pattern, depth FROM task_store
WHERE url IN (SELECT url FROM fetched_pages)
"""

TASK_STORE_SCAN_SQL = """
SELECT oid, id, url, pattern, depth, (url IS NOT NULL AND pattern IS NOT NULL) AS valid
FROM task_store
"""

CRAWL_PATTERN_MATCH_SQL = """
WITH latest AS (
  SELECT url, fetch_id, (status = 200 AND body IS NOT NULL) AS ok, body
  FROM fetched_pages
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), checked AS (
  SELECT t.oid, t.id, t.url, l.fetch_id,
         CASE WHEN l.url IS NULL OR NOT l.ok THEN 500
              WHEN contains(l.body, t.pattern) THEN 200 ELSE 404 END AS status
  FROM task_store t LEFT JOIN latest l ON t.url = l.url
  WHERE t.url IS NOT NULL AND t.pattern IS NOT NULL
)
SELECT oid, id, url, status, fetch_id,
       CASE status WHEN 404 THEN 'search pattern not found'
                   WHEN 500 THEN 'page could not be fetched' ELSE 'pattern found' END AS message
FROM checked
"""


def _validated(run: Run) -> DataFrame:
    """Validated requests, written once per run and read back."""
    return run.write(crawl.validate_requests(run.table("crawl_requests")), "validated")


def _latest(run: Run) -> DataFrame:
    return changelog.latest_fetches(run.table("fetched_pages"))


def crawl_request_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw crawl requests split into typed parameters and rejects (written apart)."""
    run = Run(spark, tables_dir, "crawl_request_validate")
    validated = _validated(run)
    validated.where(~F.col("valid")).select("request_id", "status", "message").write.parquet(
        run.path("rejects"))
    return validated


def crawl_task_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One crawl task per valid request, with the request id as task id."""
    run = Run(spark, tables_dir, "crawl_task_create")
    return crawl.create_tasks(crawl.validate_requests(run.table("crawl_requests")))


def tasks_insert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Append the new tasks to the task store; returns the appended documents.

    With a lasting ``state_dir`` a rerun over the same requests adds nothing and
    returns their documents again; later requests give a batch of new tasks.
    """
    run = Run(spark, tables_dir, "tasks_insert", state_dir)
    tasks = crawl.create_tasks(_validated(run))
    return documents.insert_tasks(spark, tasks, run.table("task_store"), run.state("store"),
                                  topics.content_name("requests", tasks, ["id"]))


def crawl_task_submit(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Validate, store, publish and report one outcome per request."""
    run = Run(spark, tables_dir, "crawl_task_submit", state_dir)
    validated = _validated(run)
    outcomes = plan.submit(spark, validated, run.table("task_store"), run.state("store"),
                           run.state("topics/submitted-crawl-tasks"), run.table("task_log"),
                           topics.content_name("requests", validated, ["request_id"]))
    return run.write(outcomes, "outcomes")


def task_get(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each published task id, the stored document with the smallest oid."""
    run = Run(spark, tables_dir, "task_get")
    ids = plan.published_tasks(run.table("task_log")).select("id")
    return documents.first_by_id(run.table("task_store"), ids)


def tasks_find_by_id(spark: SparkSession, tables_dir: str, task_id: int = 1) -> DataFrame:
    """Every stored document with the given id (default 1, the legacy id)."""
    run = Run(spark, tables_dir, "tasks_find_by_id")
    return documents.find_by_id(run.table("task_store"), task_id)


def tasks_for_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored task whose url was fetched."""
    run = Run(spark, tables_dir, "tasks_for_urls")
    urls = run.table("fetched_pages").select("url")
    return documents.find_by_values(run.table("task_store"), "url", urls)


def page_latest_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest fetch of every url."""
    run = Run(spark, tables_dir, "page_latest_fetch")
    return changelog.page_latest_fetch(run.table("fetched_pages"))


def crawl_pattern_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored task's page contains its pattern: 200, 404 or 500."""
    run = Run(spark, tables_dir, "crawl_pattern_match")
    return plan.pattern_match(run.table("task_store"), _latest(run))


def task_outcome_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored task checked against every fetch of its page, to see when it matched."""
    run = Run(spark, tables_dir, "task_outcome_history")
    return plan.outcome_history(run.table("task_store"), run.table("fetched_pages"))


def crawl_check_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw request answered directly: 400, or the page check's status."""
    run = Run(spark, tables_dir, "crawl_check_requests")
    return plan.check_requests(crawl.validate_requests(run.table("crawl_requests")), _latest(run))


def task_runner(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Check the tasks the task-runner group has not consumed, then commit its position.

    With a lasting ``state_dir`` the next call checks only tasks published since.
    """
    run = Run(spark, tables_dir, "task_runner", state_dir)
    commits_dir = run.state("commits")
    positions = consumers.positions_from(spark, run.table("consumer_offsets"), commits_dir)
    result = run.write(plan.run_tasks(spark, run.table("task_log"), positions, _latest(run)), "checked")
    consumers.commit(spark, result, commits_dir, plan.TASK_RUNNER_GROUP, plan.TASK_TOPIC, "task_runner")
    return result


def crawl_to_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages reached from each stored task within its depth that contain its pattern."""
    run = Run(spark, tables_dir, "crawl_to_depth")
    latest = run.write(_latest(run), "latest_fetches")
    return crawl.crawl_to_depth(run.table("task_store"), latest)


def crawl_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The urls to fetch next: reached by stored tasks, but without a usable page."""
    run = Run(spark, tables_dir, "crawl_frontier")
    latest = run.write(_latest(run), "latest_fetches")
    return crawl.crawl_frontier(run.table("task_store"), latest)


def page_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All known urls ranked by the links between pages, to fetch the most important first."""
    run = Run(spark, tables_dir, "page_ranks")
    return crawl.page_ranks(run.write(_latest(run), "latest_fetches"))


def crawl_service(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Crawl every submitted task, publish its result and keep one report for it.

    Returns the reports table. Tasks with a report are not crawled again, so with
    a lasting ``state_dir`` a rerun adds no result and no report. Undecodable task
    records go to a rejects table.
    """
    run = Run(spark, tables_dir, "crawl_service", state_dir)
    typed = run.ingest("task_log", decode_tasks)
    reports_dir = run.state("reports")
    plan.report_tasks(spark, run.typed(typed, plan.TASK_FIELDS, valid_only=True),
                      run.write(_latest(run), "latest_fetches"), reports_dir, run.state("topics/crawl-results"))
    return plan.read_reports(spark, reports_dir)


def unpublished_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tasks that were never published to the task topic."""
    run = Run(spark, tables_dir, "unpublished_tasks")
    return plan.unpublished(run.table("task_store"), run.table("task_log"))


def duplicate_publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks published more than once."""
    run = Run(spark, tables_dir, "duplicate_publications")
    return plan.duplicate_publications(run.table("task_log"))


def tasks_republish(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Publish stored but unpublished tasks once; returns the appended records."""
    run = Run(spark, tables_dir, "tasks_republish", state_dir)
    topic_dir = run.state("topics/submitted-crawl-tasks")
    task_log = run.table("task_log").unionByName(topics.read_topic(spark, topic_dir))
    missing = run.write(plan.unpublished_records(run.table("task_store"), task_log), "missing")
    plan.publish_tasks(spark, missing, task_log, topic_dir, topics.content_name("republish", missing, ["value"]))
    return missing.select("key", "value")


def task_store_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The task store read with the task schema; unreadable documents are quarantined."""
    run = Run(spark, tables_dir, "task_store_scan")
    docs = run.table("task_store").withColumn(
        "valid", F.col("url").isNotNull() & F.col("pattern").isNotNull())
    scanned = run.write(docs, "documents")
    scanned.where(~F.col("valid")).write.parquet(run.path("quarantine"))
    return scanned


def tasks_json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tasks as compact JSON key and value bytes, ready to publish."""
    run = Run(spark, tables_dir, "tasks_json_encode")
    return plan.encode_tasks(run.table("task_store")).select("oid", "key", "value")


def task_log_decode_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The task topic decoded strictly: any undecodable record fails the job."""
    run = Run(spark, tables_dir, "task_log_decode_strict")
    rows = strict(decode_tasks(run.table("task_log")), "task").select(*TASK_LOG_COLUMNS)
    return run.write(rows, "tasks")
