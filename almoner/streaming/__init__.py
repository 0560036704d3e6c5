"""Structured Streaming jobs that incrementally update stored tables.

Gifts and contacts are often entered years late, and all of them must be counted. These jobs
therefore use no watermarks and never drop late data. Their final results are independent of
micro-batch boundaries and arrival order.
"""
