"""chirpflow: Spark jobs for a keyed log of short social posts.

The library reads a landed post log (``partition, offset, record_ts, key,
value``), decodes the unescaped ``{"message":"name=value; ..."}`` envelope,
sets malformed records aside, filters by hashtag, counts posts per user in
tumbling windows with an explicit rule for late records, keeps an archive of
valid posts as documents, and publishes posts and counts back as keyed
records.  Every transformation is a ``DataFrame -> DataFrame`` function, so
the same code serves batch backfills and Structured Streaming jobs.

Layout:

* ``functions``  column expressions (envelope, fields, codecs, times)
* ``operators``  DataFrame operators built from those expressions
* ``plans``      named queries over a folder of tables, ``(spark, dir) -> DataFrame``
* ``sources``    table and log-folder readers and writers
* ``streaming``  checkpointed streaming jobs
"""

__version__ = "0.1.0"
