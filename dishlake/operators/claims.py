"""First-come, first-served conflict resolution with all-or-nothing resource allocation.

A rejected claimant leaves its resources available to later ones, so one decision can depend on a
long chain of earlier decisions. Claimants are range-partitioned, and each task scans its partition
in order. It resolves every claimant that does not depend on an earlier partition: all of the first
partition and usually most of the others. The rest are deferred to the next iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count

from dishlake.operators.joins import skew_join
from dishlake.operators.unions import union_all
from dishlake.sources.scratch import materialize


def find_rejected_claimants(claims: DataFrame) -> DataFrame:
    """Return each ``claimant`` that requests a resource already allocated to an earlier claimant.

    ``claims`` has distinct rows of ``claimant`` (a bigint that defines the order) and ``resource``.
    """
    resolved_dfs = []
    while True:
        conflicts = materialize(_get_conflicting_claims(claims), "claims")
        outcomes = materialize(_resolve_claims_by_block(conflicts), "walked")
        if outcomes.where("won IS NULL").isEmpty():
            return (
                union_all([*resolved_dfs, outcomes]).where("NOT won").select("claimant")
            )
        resolved_dfs.append(
            materialize(
                _get_resolved_claimants(conflicts, outcomes.where("won")), "decided"
            )
        )
        unresolved = skew_join(
            conflicts, resolved_dfs[-1], "claimant", "left_anti", spread_by="resource"
        )
        claims = unresolved.drop("first")


def _get_conflicting_claims(claims: DataFrame) -> DataFrame:
    """Return the claims on resources with multiple claimants, with the earliest as ``first``.

    Resources requested by exactly the same two claimants collapse into one, so a very large claim
    submitted twice reduces to two rows.
    """
    resource_stats = claims.groupBy("resource").agg(
        F.min("claimant").alias("first"),
        F.max("claimant").alias("last"),
        count("*").alias("n"),
    )
    resource_key_expr = (
        "IF(n = 2, concat(first, ' and ', last), concat('for ', resource)) AS resource"
    )
    conflicts = skew_join(
        claims, resource_stats.where("n > 1"), "resource", spread_by="claimant"
    )
    return conflicts.selectExpr("claimant", resource_key_expr, "first").distinct()


def _resolve_claims_by_block(conflicts: DataFrame) -> DataFrame:
    """Return whether each claimant ``won``, or null if that depends on an earlier partition."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        claims = (
            claim for batch in batches for claim in zip(*batch.to_pydict().values())
        )
        allocated, pending, outcomes = set(), set(), {}
        for claimant, claimant_rows in groupby(claims, itemgetter(0)):
            requested = {resource: first for _, resource, first in claimant_rows}
            outcomes[claimant] = None
            if not allocated.isdisjoint(requested):
                outcomes[claimant] = False
            elif pending.isdisjoint(requested) and all(
                first in outcomes for first in requested.values()
            ):
                outcomes[claimant] = True
                allocated.update(requested)
            else:
                pending.update(requested)
        columns = [
            pa.array(outcomes.keys(), pa.int64()),
            pa.array(outcomes.values(), pa.bool_()),
        ]
        yield pa.record_batch(columns, ["claimant", "won"])

    sorted_claims = conflicts.repartitionByRange("claimant").sortWithinPartitions(
        "claimant"
    )
    return sorted_claims.mapInArrow(resolve_partition, "claimant bigint, won boolean")


def _get_resolved_claimants(claims: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the winners (``won`` is true) and the claimants that conflict with them (false)."""
    winning_claims = skew_join(
        claims, winners, "claimant", "left_semi", spread_by="resource"
    )
    owners = winning_claims.select("resource", col("claimant").alias("owner"))
    return (
        skew_join(claims, owners, "resource", spread_by="claimant")
        .groupBy("claimant")
        .agg(bool_and(col("claimant") == col("owner")).alias("won"))
    )
