"""marketlens: batch and streaming analytics for marketplace order data on Apache Spark.

Every analysis is a function from DataFrames to a DataFrame built from Spark's own
operators, so Catalyst prunes columns, pushes filters into the scans and picks the
join strategy.  I/O (typed scans, the SQL warehouse, streaming sinks) is kept in
``marketlens.sources`` and ``marketlens.streaming``.
"""

__version__ = "0.1.0"
