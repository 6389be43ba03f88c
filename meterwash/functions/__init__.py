"""Cleaning rules implemented as functions that take and return column expressions.

All rules use built-in Spark expressions. They never raise on malformed input and are independent
of the session time zone.
"""
