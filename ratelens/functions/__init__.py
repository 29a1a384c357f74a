"""Column expressions, all made of built-in functions that run in the JVM.

Where a function takes a `str`, it is a column name or any other SQL expression.
"""
