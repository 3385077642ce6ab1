"""Jobs and reports, one package per topic.

Each package contains DataFrame transformations, the jobs that write their results, and a
``queries`` module that runs them on a data directory. Its ``sql`` directory contains equivalent
DuckDB queries, which the tests use as a reference.
"""
