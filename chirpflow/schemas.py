"""Declared schemas of the tables and streams the jobs read and write."""

# The landed input log: log metadata plus the producer's key and value.
RECORDS = "partition INT, offset BIGINT, record_ts TIMESTAMP, key STRING, value STRING"

# Structured posts waiting to be published.
TWEETS = "tweet_id BIGINT, user_id STRING, created_at TIMESTAMP, tweet_text STRING, hashtags STRING"

# The count topic: counting key and an 8-byte big-endian count.
COUNT_RECORDS = "partition INT, offset BIGINT, record_ts TIMESTAMP, key STRING, value BINARY"

# The document store: fields in insert order, names unique in a document.
ARCHIVE = (
    "doc_id STRING, partition INT, offset BIGINT, inserted_at TIMESTAMP, "
    "doc ARRAY<STRUCT<name: STRING, value: STRING>>"
)

# Commit history of the reading jobs.
COMMITS = "group_id STRING, partition INT, committed_offset BIGINT, committed_at TIMESTAMP"

# Tables the decode and archive jobs write.
FIELDS = "partition INT, offset BIGINT, pos INT, field STRING, field_value STRING"
REJECTS = "partition INT, offset BIGINT, value STRING"
DOCUMENTS = "partition INT, offset BIGINT, doc MAP<STRING, STRING>"

# The order in which records of all log partitions landed.
LANDINGS = "landing_seq BIGINT, partition INT, offset BIGINT, landed_at TIMESTAMP"

# Table names in a tables folder and their schemas.
TABLES = {
    "tweet_log": RECORDS,
    "log_landings": LANDINGS,
    "tweets": TWEETS,
    "count_updates": COUNT_RECORDS,
    "tweet_archive": ARCHIVE,
    "consumer_offsets": COMMITS,
}
