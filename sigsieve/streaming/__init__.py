"""Structured Streaming jobs. Each maintains one table and can be stopped and resumed.

No job sets a watermark, so late data is never dropped.
"""
