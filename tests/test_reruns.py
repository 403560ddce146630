"""Jobs with a lasting state folder: a second call adds nothing, a third only what is new."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventloom.jobs import crawl, orders, topics
from eventloom.sources.tables import read_table

from helpers import collect


def grown(spark, source: str, folder: str, names: list[str], new: dict[str, object]) -> list[str]:
    """Two copies of a tables folder: without the rows that ``new`` selects, then with all."""
    out = []
    for step in ("before", "after"):
        for name in names:
            table = read_table(spark, source, name)
            if step == "before" and name in new:
                table = table.where(~new[name])
            table.write.parquet(f"{folder}/{step}/{name}.parquet")
        out.append(f"{folder}/{step}")
    return out


@pytest.mark.parametrize("job, log", [(topics.speed_consumer, "speed_log"), (crawl.task_runner, "task_log")])
def test_consumers_carry_on_where_they_stopped(spark, workdir, sf0001, job, log):
    names = [log, "consumer_offsets", "fetched_pages"]
    late = F.col("offset") >= read_table(spark, sf0001, log).agg(F.max("offset")).first()[0] - 20
    before, after = grown(spark, sf0001, workdir, names, {log: late})
    state = os.path.join(workdir, "state")
    first = collect(job(spark, before, state), "partition", "offset")
    assert job(spark, before, state).count() == 0
    third = collect(job(spark, after, state), "partition", "offset")
    assert third and job(spark, after, state).count() == 0
    assert sorted(first + third) == collect(job(spark, after), "partition", "offset")
