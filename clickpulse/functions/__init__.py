"""Column-level helpers: typing, keys, JSON status, area tiers and text folding.

All are built from Spark's own SQL functions, so they stay inside whole-stage
code generation; there are no Python UDFs.
"""
