"""Structured Streaming jobs.

Visits can be duplicated and arrive days late, and none may be dropped, so no watermark could safely close a
window. The jobs therefore keep their state in date-partitioned tables instead of the streaming state store,
and each micro-batch recomputes the keys it affects. Every step is idempotent, so replaying a batch after a
restart neither loses nor duplicates rows. Only ``live`` trades that guarantee for lower latency.
"""
