"""Structured Streaming jobs whose sinks survive restarts and replays."""
