"""Structured Streaming jobs over the time-log form responses.

``source``  -- the time log as a stream, with its arrival order.
``keyed``   -- merge-on-read keyed tables that micro-batches upsert into.
``jobs``    -- ingest, running per-batch totals, windowed daily minutes and
               unmatched-batch alerts.
"""
