"""Structured Streaming jobs. None uses a watermark, because late-arriving tickets must always be billed."""
