"""Structured Streaming jobs: the publisher, the subscriber and the live views."""
