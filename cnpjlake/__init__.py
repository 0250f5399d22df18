"""Spark jobs that turn a published national company registry into analysis-ready tables.

The package has five layers:

* ``sources``   -- reading registry tables, landing listings and remote files; writing snapshots.
* ``functions`` -- column expressions (keys, dates, size classes, text rules, HTML parsing).
* ``operators`` -- DataFrame-to-DataFrame building blocks (fact build, roll-ups, reports, graphs).
* ``plans``     -- end-to-end jobs that take ``(spark, root)`` and return a result DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
