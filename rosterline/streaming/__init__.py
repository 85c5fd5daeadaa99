"""Structured Streaming jobs that update stored tables with exactly-once semantics.

None of them sets a watermark, because late rows must never be dropped. Each job keeps its state in stored tables,
laid out so that the work per micro-batch does not grow with the length of the history.

Every job takes a ``progress`` checkpoint directory and returns once all available data is processed. Pass a trigger
interval such as ``every="1 minute"`` to keep it running instead.
"""
