"""Structured Streaming jobs: landing requests and replies, answering, index sync and request rates."""
