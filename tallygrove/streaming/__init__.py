"""Streaming queries that update their results as rows arrive.

No stream uses a watermark, because late data is always accepted: results are independent of input order and
micro-batch boundaries. Each stream resumes from its checkpoint with exactly-once semantics.
"""
