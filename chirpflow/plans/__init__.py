"""Named queries over a tables folder.

Every query is a function ``(spark, tables_dir) -> DataFrame`` that reads
the landed tables it needs from ``tables_dir`` and returns its result with
fixed column names and types.  ``QUERIES`` lists them by name for the
command line.  Modules keep a DuckDB statement of what each query returns
(``*_SQL`` constants) beside its code; the tests compare the two.
"""

from __future__ import annotations

from chirpflow.plans import archive, commits, count_topic, decoding, erasure, lateness, log_audit
from chirpflow.plans import publishing, streams, windows

QUERIES = {
    # decoding of the input log
    "extract_messages": decoding.extract_messages,
    "key_by_user": decoding.key_by_user,
    "quarantine_malformed": decoding.quarantine_malformed,
    "decode_documents": decoding.decode_documents,
    "decode_log": decoding.decode_log,
    "archive_valid_posts": decoding.archive_valid_posts,
    "filter_kafka_posts": decoding.filter_kafka_posts,
    "key_mismatch_records": decoding.key_mismatch_records,
    "parse_disagreements": decoding.parse_disagreements,
    "decoded_posts": decoding.decoded_posts,
    "field_name_profile": decoding.field_name_profile,
    "repair_malformed": decoding.repair_malformed,
    # one user's records
    "erase_user": erasure.erase_user,
    # log positions
    "missing_offsets": log_audit.missing_offsets,
    "duplicate_positions": log_audit.duplicate_positions,
    "resent_records": log_audit.resent_records,
    # windowed counts without a lateness rule
    "window_counts_batch": windows.window_counts_batch,
    "kafka_posts_per_window": windows.kafka_posts_per_window,
    "tag_counts_per_window": windows.tag_counts_per_window,
    "users_per_window": windows.users_per_window,
    "kafka_share_per_window": windows.kafka_share_per_window,
    "user_activity": windows.user_activity,
    "busiest_window_per_user": windows.busiest_window_per_user,
    "trending_tags": windows.trending_tags,
    # the no-grace lateness rule
    "exact_vs_watermark_counts": lateness.exact_vs_watermark_counts,
    "admitted_records": lateness.admitted_records,
    "late_records": lateness.late_records,
    "running_counts": lateness.running_counts,
    "count_posts_per_window": lateness.count_posts_per_window,
    "final_window_counts": lateness.final_window_counts,
    "window_counts_with_grace": lateness.window_counts_with_grace,
    "encode_final_counts": lateness.encode_final_counts,
    "health_per_hour": lateness.health_per_hour,
    "late_rate_per_partition": lateness.late_rate_per_partition,
    "late_drops_per_window": lateness.late_drops_per_window,
    # the count topic
    "read_count_feed": count_topic.read_count_feed,
    "latest_count_per_key": count_topic.latest_count_per_key,
    "count_feed_rejects": count_topic.count_feed_rejects,
    "audit_count_feed": count_topic.audit_count_feed,
    # the archive
    "count_documents": archive.count_documents,
    "first_documents": archive.first_documents,
    "dedupe_archive": archive.dedupe_archive,
    "archive_docs_per_user": archive.archive_docs_per_user,
    "archive_field_coverage": archive.archive_field_coverage,
    "merge_archive": archive.merge_archive,
    "archive_gaps": archive.archive_gaps,
    "resume_archive_job": archive.resume_archive_job,
    "archive_coverage_per_partition": archive.archive_coverage_per_partition,
    # reading jobs' commits
    "resume_positions": commits.resume_positions,
    "offset_resets": commits.offset_resets,
    "drain_records": commits.drain_records,
    "pending_records": commits.pending_records,
    "consumer_lag": commits.consumer_lag,
    # publishing posts
    "publish_tweets": publishing.publish_tweets,
    "publish_quarantine": publishing.publish_quarantine,
    "latest_tweets": publishing.latest_tweets,
    "publish_round_trip": publishing.publish_round_trip,
    # streaming runs, read back as tables
    "read_records": streams.read_records,
    "store_documents": streams.store_documents,
    "run_topic_jobs": streams.run_topic_jobs,
    "publish_count_feed": streams.publish_count_feed,
    "stream_window_counts_watermark": streams.stream_window_counts_watermark,
}


def result_sql(name: str) -> str | None:
    """The DuckDB statement of what query ``name`` returns, if it has one.

    Statements live beside each query as ``<NAME>_SQL`` module constants and
    read views named like the tables.
    """
    attribute = f"{name.upper()}_SQL"
    for module in (
        archive, commits, count_topic, decoding, erasure, lateness, log_audit, publishing, streams, windows
    ):
        if hasattr(module, attribute):
            return getattr(module, attribute)
    return None
