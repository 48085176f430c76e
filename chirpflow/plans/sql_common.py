"""Shared DuckDB fragments for the statements of what the log queries return.

``LOG_CTE`` restates the reading rules in SQL, independently of the Spark
code:

* ``records``     one row per log position (copies are identical rows)
* ``parsed``      + ``message``: text between the first ``"message":"`` that a
                  ``"`` follows on the same line, and that ``"``
* ``keyed``       + ``user_id`` (first ``user_id=`` run, else UNKNOWN_USER),
                  ``window_start``, ``window_end`` of the 30-second window
* ``fielded``     + ``kv``: pairs split at ``;`` + whitespace, at the first ``=``,
                  ends stripped of characters up to U+0020
* ``documented``  + ``doc`` (last value of a name wins) and ``valid``
* ``timed``       + ``stream_time`` and ``late`` under the no-grace rule
"""

LOG_CTE = r"""
WITH records AS (
  SELECT DISTINCT "partition", "offset", record_ts, "key", "value" FROM tweet_log
), parsed AS (
  SELECT *,
    CASE WHEN regexp_matches("value", '"message":"[^"\n\r\x{85}\x{2028}\x{2029}]*"')
         THEN regexp_extract("value", '"message":"([^"\n\r\x{85}\x{2028}\x{2029}]*)"', 1)
    END AS message
  FROM records
), keyed AS (
  SELECT *,
    coalesce(nullif(regexp_extract(message, 'user_id=([^;]+)', 1), ''), 'UNKNOWN_USER') AS user_id,
    to_timestamp((epoch_ms(record_ts) // 30000) * 30) AS window_start,
    to_timestamp((epoch_ms(record_ts) // 30000) * 30 + 30) AS window_end
  FROM parsed
), fielded AS (
  SELECT *,
    list_transform(
      list_filter(string_split_regex(message, ';[ \t\n\x0B\f\r]*'), lambda p: strpos(p, '=') > 0),
      lambda p: {'name': regexp_replace(split_part(p, '=', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                 'value': regexp_replace(substr(p, strpos(p, '=') + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')}
    ) AS kv
  FROM keyed
), documented AS (
  SELECT *,
    map_from_entries(list_transform(
      list_filter(kv, lambda x, i: NOT list_contains(list_transform(kv[i + 1:], lambda y: y.name), x.name)),
      lambda x: {'key': x.name, 'value': x.value})) AS doc,
    list_contains(list_transform(kv, lambda y: y.name), 'user_id')
      AND list_contains(list_transform(kv, lambda y: y.name), 'tweet_text') AS valid
  FROM fielded
), timed AS (
  SELECT *, coalesce(window_end <= stream_time, false) AS late
  FROM (SELECT *, max(record_ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
        FROM documented)
)
"""

# Latest commit per reading job and partition.
LATEST_COMMITS_CTE = """
latest AS (
  SELECT group_id, "partition", committed_offset, committed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, "partition"
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets)
  WHERE rn = 1
)
"""
