"""Clickstream analytics for online shops, written as Spark DataFrame jobs.

The package turns a raw page-action log, user and product dimensions, a city
list and an ad-click message log into session, category, funnel, area and
advertising reports.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions so that Catalyst can push filters to the scan,
prune columns and plan partial aggregation; I/O stays at the edges
(``sources`` and ``sinks``), job entry points live in ``plans`` and the
ad-click stream jobs in ``streaming``.
"""

__all__ = ["schemas", "params", "session"]
