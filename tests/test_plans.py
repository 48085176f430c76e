"""Plan shape of every registered batch query.

Each record's envelope, counting key and fields are parsed at most once,
and no query runs Python code per row.
"""

import pytest

from chirpflow.functions import message as msg
from chirpflow.plans import QUERIES

STREAMING = {
    "read_records", "publish_count_feed", "stream_window_counts_watermark", "store_documents", "run_topic_jobs"
}
BATCH = sorted(set(QUERIES) - STREAMING)

# Queries that read one parsed input twice (a piece table joined back to
# its rows); the shared shuffle stage is computed once and reused.
SHARED_INPUT = {"running_counts", "busiest_window_per_user", "exact_vs_watermark_counts"}


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", sorted(set(BATCH) - SHARED_INPUT))
def test_each_parse_runs_once(spark, tables_dir, name):
    plan = QUERIES[name](spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(msg.MESSAGE_PATTERN) <= 1
    assert plan.count(msg.USER_ID_PATTERN) <= 1
    assert plan.count("split(") <= 1


@pytest.mark.parametrize("name", sorted(SHARED_INPUT))
def test_shared_input_is_computed_once(spark, tables_dir, name):
    df = QUERIES[name](spark, tables_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan and "Reused" in plan


@pytest.mark.parametrize("name", BATCH)
def test_no_python_evaluation(spark, tables_dir, name):
    plan = QUERIES[name](spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_log_scan_reads_only_needed_columns(spark, tables_dir):
    plan = QUERIES["late_records"](spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "value" not in plan.split("ReadSchema:")[1].split("\n")[0]
