"""Structured Streaming versions of the jobs. They never drop late data and are safe to restart."""
