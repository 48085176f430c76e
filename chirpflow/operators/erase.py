"""Finding everything that belongs to one user: posts, log records, counts and documents.

Records are named by ``source``, the table, and ``record_id``.  A record is
the user's if it was posted or keyed by them; posts of others that mention the
user stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.functions import message as msg

# Columns that name a record of each table.
RECORD_KEYS = {
    "tweets": ["tweet_id"],
    "tweet_log": ["partition", "offset"],
    "count_updates": ["partition", "offset"],
    "tweet_archive": ["doc_id"],
}


def _names_user(value: str, user: str) -> Column:
    """A value, well-formed or not, that says ``user_id=<user>``, with blanks around the sign or not."""
    blank = r"[\x00-\x20]*"
    quoted = r"\Q" + user.replace(r"\E", r"\E\\E\Q") + r"\E"
    return F.col(value).rlike(rf"(?<![A-Za-z0-9_])user_id{blank}={blank}{quoted}(?![A-Za-z0-9_])")


def belongs_to(source: str, user: str) -> Column:
    """True for rows of table ``source`` that are ``user``'s."""
    is_user = lambda c: msg.strip_edges(c) == F.lit(user)
    found = {
        "tweets": lambda: is_user("user_id"),
        "tweet_log": lambda: F.coalesce(is_user("key"), F.lit(False)) | _names_user("value", user),
        "count_updates": lambda: is_user("key"),
        "tweet_archive": lambda: F.exists("doc", lambda p: (p["name"] == "user_id") & is_user(p["value"])),
    }[source]()
    return F.coalesce(found, F.lit(False))


def records_of(tables: dict[str, DataFrame], user: str) -> DataFrame:
    """``source, record_id`` of every record of ``user`` in ``tables``, by name."""
    found = [
        rows.where(belongs_to(source, user)).select(
            F.lit(source).alias("source"), F.concat_ws(":", *[F.col(c).cast("string") for c in RECORD_KEYS[source]]).alias("record_id")
        )
        for source, rows in tables.items()
    ]
    return reduce(DataFrame.unionByName, found).distinct()


def without_user(rows: DataFrame, source: str, user: str) -> DataFrame:
    """``rows`` of table ``source`` less all rows of ``user``'s records; order of columns unchanged."""
    keys = RECORD_KEYS[source]
    gone = rows.where(belongs_to(source, user)).select(*keys).distinct()
    return rows.join(gone, keys, "left_anti").select(*rows.columns)
