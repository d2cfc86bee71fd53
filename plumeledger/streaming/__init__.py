"""Structured Streaming jobs that incrementally update stored tables as files land.

Late data is always accepted, so there are no watermarks and state grows with the number of keys. Offsets
and state are checkpointed in the store and every write is idempotent, so a restarted stream neither
loses nor duplicates input. Each ``start`` function returns the running queries.
"""
