"""Feed builds, reports and the refresh job.

Every job is a function of ``(spark, data_dir)`` that reads the raw feed
tables under ``data_dir`` and returns a DataFrame; the DataFrame-level
function it wraps is exported beside it for callers that already hold the
inputs.  Where a job's result can be stated in SQL, the module also holds a
``*_SQL`` constant over the raw tables (as views named after them), used by
the tests as an independent check.
"""
