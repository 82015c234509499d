"""DataFrame -> DataFrame operators: filters, aggregates, windows, joins and audits."""

from nowcast.operators import aggregates, audits, filters, joins, windows

__all__ = ["aggregates", "audits", "filters", "joins", "windows"]
