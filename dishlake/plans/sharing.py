"""Materialization of expensive query fragments for reuse across jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from dishlake.sources.scratch import materialize
from dishlake.sources.tables import Tables

PlanFragment = Callable[[Tables], DataFrame]


class SharingTables(Tables):
    """Tables for a multi-job run, in which each ``shareable`` fragment is materialized once.

    ``overrides`` replaces tables with DataFrames that have the same rows but a physical layout
    suited to the run.
    """

    def __init__(self, tables: Tables, **overrides: DataFrame):
        super().__init__(tables.replacing(**overrides).__getitem__, tables.export)
        self._fragments: dict[PlanFragment, DataFrame] = {}
        self._locks: dict[PlanFragment, threading.Lock] = {}

    def fragment(self, plan: PlanFragment) -> DataFrame:
        with self._locks.setdefault(plan, threading.Lock()):
            if plan not in self._fragments:
                self._fragments[plan] = materialize(plan(self), plan.__name__)
        return self._fragments[plan]


def shareable(plan: PlanFragment) -> PlanFragment:
    """Mark a fragment that is far smaller than its input for reuse. It stays lazy in standalone jobs."""

    @wraps(plan)
    def wrapper(t: Tables) -> DataFrame:
        return t.fragment(plan) if isinstance(t, SharingTables) else plan(t)

    return wrapper
