"""Spend reports, operations reports and cleaning audits.

Each takes a DataFrame with the clean columns it requires, either a persisted clean table or the output
of :class:`meterwash.operators.cleaner.Cleaner`. Monetary sums are exact, ignore nulls, and default to 0
when there are no values to sum.
"""
