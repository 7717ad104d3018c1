"""Structured Streaming jobs over the topic: landing, strict checking and live metrics."""
