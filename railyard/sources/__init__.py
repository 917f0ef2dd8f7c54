"""Readers and writers for the transit tables, feeds, topics and backlogs."""
