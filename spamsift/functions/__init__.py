"""Column expressions shared by batch and streaming jobs.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors.  The only Python helpers are
two Arrow-batched pandas UDFs in :mod:`spamsift.functions.urls` and
:mod:`spamsift.functions.html` for URI resolution and HTML entity decoding,
which Spark has no built-in for.
"""
