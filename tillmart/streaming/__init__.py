"""Structured Streaming jobs that keep tables up to date.

No job uses a watermark: results are upserted, so late data is included however late it arrives.
"""
