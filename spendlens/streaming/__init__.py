"""Structured Streaming jobs that incrementally update tables as files and batches arrive.

No job uses a watermark: exports can repeat orders of any age, so late data is never dropped. Each job
resumes from its checkpoint and is idempotent if a micro-batch is replayed.
"""
