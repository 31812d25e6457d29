"""Structured Streaming: table streams, exactly-once sinks, event-time windows and stream joins.

The window and join operators take any DataFrame, batch or streaming, so one definition
serves a live stream and a batch recomputation of the same result.
"""
