"""Structured Streaming versions of the stages.

Each stream reads newly landed files and runs the batch stage logic on every
micro-batch with ``foreachBatch``. Deduplication is against the stored ids, not
a watermark, so a row is kept however late it arrives, and a replayed
micro-batch changes nothing. Progress lives in a checkpoint folder.
"""
