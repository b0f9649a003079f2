"""Web access-log and course-click analytics on Apache Spark.

Subpackages: ``functions`` (Column expressions), ``operators`` (DataFrame
operators), ``plans`` (batch pipelines), ``sources`` and ``sinks`` (I/O),
``streaming`` (Structured Streaming jobs) and ``jobs`` (ready-to-run jobs over
a folder of tables). ``python -m logpulse`` runs the production jobs.
"""

__version__ = "0.1.0"
