"""Every query with a DuckDB statement returns exactly the same rows as it."""

import os
import re

import pytest

from chirpflow.plans import QUERIES, result_sql
from tests.compare import describe_difference, duckdb_over, duckdb_rows, spark_rows

WITH_SQL = sorted(name for name in QUERIES if result_sql(name) is not None)
DATASETS = tuple(os.environ.get("CHIRPFLOW_TEST_SCALES", "sf0.001,odd").split(","))

# Publishing stamps rows without a creation time with the publish time.
_PUBLISH_TIME = re.compile(r"timestamp=20(2[7-9]|[3-9]\d)[^;]*;")


def _mask_publish_time(rows):
    from collections import Counter

    masked = Counter()
    for row, n in rows.items():
        masked[tuple(_PUBLISH_TIME.sub("timestamp=<now>;", v) if isinstance(v, str) else v
                     for v in row)] += n
    return masked


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_its_sql(spark, data_root, name, dataset):
    tables_dir = f"{data_root}/{dataset}"
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {dataset} tables")
    got = spark_rows(QUERIES[name](spark, tables_dir))
    want = duckdb_rows(duckdb_over(tables_dir), result_sql(name))
    if name == "publish_tweets":
        got, want = _mask_publish_time(got), _mask_publish_time(want)
    assert got == want, describe_difference(got, want)


def test_queries_return_declared_columns(spark, data_root):
    """Column names of a few queries, as users select them."""
    tables_dir = f"{data_root}/sf0.001"
    assert QUERIES["count_posts_per_window"](spark, tables_dir).columns == [
        "user_id", "window_start", "window_end", "tweet_count"]
    assert QUERIES["decode_log"](spark, tables_dir).columns == [
        "partition", "offset", "pos", "field", "field_value"]


SESSION_SENSITIVE = [
    "count_posts_per_window", "health_per_hour", "decoded_posts", "publish_tweets",
    "window_counts_batch", "running_counts", "late_records",
]


@pytest.mark.parametrize("name", SESSION_SENSITIVE)
def test_results_do_not_depend_on_session_settings(spark, data_root, name):
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    saved = {key: spark.conf.get(key) for key in settings}
    tables_dir = f"{data_root}/odd"
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        got = spark_rows(QUERIES[name](spark, tables_dir))
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    want = duckdb_rows(duckdb_over(tables_dir), result_sql(name))
    if name == "publish_tweets":
        got, want = _mask_publish_time(got), _mask_publish_time(want)
    assert got == want, describe_difference(got, want)
