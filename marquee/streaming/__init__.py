"""Structured Streaming versions of the incremental jobs."""

__all__ = [
]
