"""Streaming jobs that incrementally update tables as files arrive.

Late data is always accepted, so watermarks cannot be used to evict state. State that grows with the
data is therefore kept in the result tables, where each micro-batch rewrites only the affected days
or appends only its own keys. Each micro-batch is applied exactly once, including across restarts.
"""
