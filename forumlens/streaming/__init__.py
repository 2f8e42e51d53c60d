"""Structured Streaming jobs. Each consumes a streaming DataFrame, updates a store and is safe to restart.

Arbitrarily late data is accepted, so no watermark can bound Spark's streaming state. State that grows with the
feed is kept in the stores instead, and each micro-batch writes only its incremental changes.
"""
