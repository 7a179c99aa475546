"""tallyspark: table reconciliation and ledger data preparation on Spark.

The library compares a source and a destination table (or two folders of
tables) and records one verdict row per table in a report table. Around that
core it ingests delivered audit-ledger extracts, standardises dates, times and
numbers, drives ingestion from dictionary and rule control tables, keeps
versioned balance tables in step through change feeds, and lays tables out for
fast reads. Everything is expressed with DataFrame operations and Spark's
built-in functions so that Catalyst plans it and the work scales with the
cluster.
"""

__version__ = "0.1.0"
