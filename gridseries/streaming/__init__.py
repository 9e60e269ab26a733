"""Structured Streaming jobs. Each persists its results to a store and resumes from its checkpoint on restart."""
