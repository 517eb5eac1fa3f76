"""Streaming jobs that incrementally update a corpus as files arrive.

Arbitrarily late data is accepted, so state cannot be bounded by a watermark. It is therefore kept
in keyed corpus tables instead of Spark's state store, and every micro-batch is an idempotent
merge. Each function returns a stream writer; the caller sets the trigger.
"""
