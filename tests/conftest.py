"""Fixtures for the library tests (helpers live in ``sparkcheck``)."""

from sparkcheck import scratch, spark

__all__ = ["scratch", "spark"]
