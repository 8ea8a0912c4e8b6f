"""Structured Streaming jobs over the image and inbound topics and the upload folder."""
