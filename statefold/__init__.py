"""Statefold uses Spark to maintain a current-state consumer table from a change event log."""

from statefold.interval import Interval
from statefold.plans.load import LoadReport, QualityError, load
from statefold.sources.json_lines import read_json_events
from statefold.sources.table import StateTable

__all__ = [
    "Interval",
    "LoadReport",
    "QualityError",
    "StateTable",
    "load",
    "read_json_events",
]
