"""Incident (support ticket) analytics on Spark.

The package follows the life of a ticket through three layers:

* raw ("bronze") batch files as the ticket API returned them,
* a cleaned ("silver") table with one typed row per incident version,
* a warehouse ("gold") fact table that the operational report reads.

Every stage is a function from DataFrame to DataFrame so that Catalyst sees the
whole plan; file I/O and session settings stay at the edges (``sources`` and
``session``).  ``plans`` holds ready-made jobs that read the tables from a
folder and return the answer of one named question.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
