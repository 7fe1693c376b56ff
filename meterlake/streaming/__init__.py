"""Structured Streaming jobs that consume the topic.

Meters backfill after outages lasting days or months, so no job uses a watermark: readings are
processed however late they arrive. All writes are idempotent, so replaying a batch has no effect.
"""
