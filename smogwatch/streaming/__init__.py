"""Structured Streaming jobs: archive the history topic, monitor the topics, score live records."""
