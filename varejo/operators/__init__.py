"""DataFrame operators: each step of a load, and the audits built on them.

Operators take and return DataFrames and write nothing; the plans in
``varejo.plans`` decide what is staged and written.
"""
