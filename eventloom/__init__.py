"""Keyed event logs on Spark: decode topic dumps, reduce changelogs to tables,
enrich and match streams, and run the order and crawl-task jobs built on them.

Every operator is a plain function from DataFrames (and Columns) to a
DataFrame, so it composes with ``DataFrame.transform`` and works on both batch
and streaming inputs where the semantics allow.
"""

__version__ = "0.1.0"
