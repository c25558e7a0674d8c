"""Structured Streaming jobs that keep stored tables up to date.

Devices can sync days late, and late-arriving rows must still be processed. A watermark would drop
them, and without one Spark's state store would grow unbounded on the executors. The stored table
therefore serves as the state: each micro-batch reads only the affected part and writes only the
changes. Tables use the micro-batch ID as their batch ID, so replaying a batch after a failure is
idempotent.

Jobs that need timers or a stream-stream join use the state store downstream of these tables: see
``chained``.
"""
