"""Spark jobs for account and login-audit tables.

The package loads account and login-log tables under declared relational
rules that Parquet does not enforce (keys, required columns, widths, value
checks, defaults, identity numbering, computed columns), audits stored tables
against those rules, and answers account and login questions in batch and
over streams.

Layout:

* ``schema``      declared table schemas and rule specs
* ``session``     session settings and the shared work folder
* ``sources``     typed readers and writers for tables and stores
* ``functions``   column expressions (folding, keys, tokens, time)
* ``operators``   DataFrame transformations, one per question or rule
* ``plans``       named jobs over a folder of tables, and the write jobs
* ``streaming``   Structured Streaming forms of the log jobs
"""

__all__ = ["schema", "session"]
