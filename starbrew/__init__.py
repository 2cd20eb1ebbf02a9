"""starbrew: turn messy directory-style records into an analysis-ready star schema on Spark.

The library is a set of DataFrame-to-DataFrame operators (``operators``, ``functions``),
readers and writers (``sources``), batch jobs that wire them together (``plans``) and
Structured Streaming variants of the ingest and staging jobs (``streaming``).
"""

__version__ = "0.1.0"
