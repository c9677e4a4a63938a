"""Structured Streaming jobs that update the lake incrementally as data arrives.

Each job function starts a streaming query. Without an ``interval``, the query processes all
available data and stops. Checkpoints are stored in the lake, so a restarted job resumes where it
left off. No job sets a watermark, because the register must never drop late-arriving rows.
"""
