"""Structured Streaming jobs that apply the batch cleaning rules to records as they arrive.

No job uses a watermark, because billing records can arrive weeks late and late data must not be dropped.
"""
