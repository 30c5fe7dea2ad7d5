"""Structured Streaming form of the annotation job."""
