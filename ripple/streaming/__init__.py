"""Streaming readers, keyed-state operators and the streaming jobs."""
