"""Structured Streaming jobs that keep stored tables up to date.

No job sets a watermark, because offices resend records years later and late data must never be dropped.
"""
