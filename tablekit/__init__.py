"""tablekit: load, profile and unpack tabular data with Spark DataFrames.

* :mod:`tablekit.sources` reads CSV, Parquet, catalog and JDBC tables and writes plain
  or partitioned tables;
* :mod:`tablekit.functions` holds column expressions (packed-record parsing, number
  guards);
* :mod:`tablekit.operators` holds DataFrame operators (packed records, profiles, rows,
  versions, sketches);
* :mod:`tablekit.plans` holds the end-to-end jobs;
* :mod:`tablekit.streaming` runs the record jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
