"""Runnable jobs: each takes a SparkSession and a folder of input tables.

Read-only jobs compute straight from the tables.  Jobs that write (loads,
registration, upserts, publish, commit, landing) do so in a new warehouse
under the session's checkpoint folder, starting from the input tables, and
return what the load left there.
"""
