"""Structured Streaming jobs that keep lake tables up to date.

No job uses a watermark, so late data is never dropped. Each job stores its checkpoint in the
lake and resumes from it on restart. Replaying a micro-batch is idempotent.
"""
