"""cdclake: change-data-capture analytics on Spark.

The library turns keyed clinical tables and their change topics into lake
tables and reports, using the same DataFrame functions for batch runs and
Structured Streaming:

* ``sources``   - reading change logs, CSV extracts and lake tables, and the
                  micro-batch writers that keep appends exactly-once.
* ``functions`` - ``Column`` helpers: JSON envelope access, epoch encodings,
                  strict text parsing, labels.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: envelope
                  decoding, copy folding, current state, history, diffs,
                  loading rules, keyed updates, checks and summaries.
* ``streaming`` - the long-running streaming jobs (bronze/silver, upserts,
                  de-duplication, hourly counts).
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``.
"""

__all__ = ["spec"]
