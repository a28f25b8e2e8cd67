"""Column expressions for cleaning text, money, dates and ids.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""
