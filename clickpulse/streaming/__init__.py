"""Structured Streaming jobs over the ad-click message stream."""
