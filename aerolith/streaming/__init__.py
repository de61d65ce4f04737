"""Structured Streaming jobs that maintain the Bronze, Silver and Gold tables incrementally."""
