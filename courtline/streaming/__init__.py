"""Structured Streaming jobs over the live point feed and landing deliveries."""
