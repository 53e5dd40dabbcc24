"""Fixtures for the tests of training-data preparation: the library tests' session."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from sparkcheck import scratch, spark

__all__ = ["scratch", "spark"]
