"""Column expressions: text, dates, numbers and distribution functions.

Everything here builds native Spark expressions, so the work stays inside
whole-stage code generation rather than Python.
"""
