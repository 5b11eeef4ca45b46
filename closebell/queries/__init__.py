"""Every job and report as a function of a session and a folder of input tables.

The folder holds one Parquet dataset per table and is only read. A query that changes stored tables does so in
a warehouse of its own under the shared checkpoint folder, and returns what it reads back from there.

Beside most queries stands a ``*_SQL`` constant: the same result, stated independently in DuckDB's dialect over
the same tables. The tests compare the two.
"""
