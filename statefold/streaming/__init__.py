"""Streaming jobs. Late events are never dropped, so none of the jobs uses a watermark."""
