"""Structured Streaming jobs: stream scoring, live view, zone occupancy, feed health."""
