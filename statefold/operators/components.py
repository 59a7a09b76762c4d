"""Connected components for graphs with high-degree nodes and arbitrarily long paths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from statefold.functions.values import build_struct
from statefold.operators.columns import with_columns_once
from statefold.operators.joins import lookup_join
from statefold.staging import StagedResult, stage

# Number of leader pointers to follow per iteration when broadcast joins make each hop cheap.
_BROADCAST_HOPS = 3


def with_component(
    df: DataFrame, column: str, edges: DataFrame, salt_by: Sequence[str] = ()
) -> DataFrame:
    """Replace each node in ``column`` with its connected component label.

    ``edges`` contains undirected edges ``(a, b)``. Each iteration merges every node into its
    lowest-hash neighbour and relabels the edges to connect the resulting groups. The hash is
    reseeded each time, so the graph contracts by a steady fraction regardless of node ids, and
    the iteration count is logarithmic (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). ``salt_by`` distinguishes a node's rows, as in ``lookup_join``.
    """
    leaders_by_iteration: list[StagedResult] = []
    remaining_edges = stage(_simplify_edges(edges))
    while remaining_edges.row_count:
        leaders = stage(
            _select_leaders(remaining_edges.frame, seed=len(leaders_by_iteration))
        )
        leaders_by_iteration.append(leaders)
        relabelled_edges = remaining_edges.frame
        for endpoint, other_endpoint in ("ab", "ba"):
            relabelled_edges = _relabel_nodes(
                relabelled_edges,
                endpoint,
                _plan_hops(leaders),
                [other_endpoint],
                leaders,
            )
        previous_edges = remaining_edges
        remaining_edges = stage(_simplify_edges(relabelled_edges))
        previous_edges.release()
    remaining_edges.release()

    # Compose the mappings in reverse, smallest first, so each large one is shuffled only once.
    mappings: list[StagedResult] = []
    for leaders in reversed(leaders_by_iteration):
        if leaders.fits_broadcast or not mappings:
            mappings = [*_plan_hops(leaders), *mappings]
        else:
            resolved = stage(
                _relabel_nodes(leaders.frame, "leader", mappings, ["node"], leaders)
            )
            for mapping in (leaders, *mappings):
                mapping.release()
            mappings = [resolved]
    return _relabel_nodes(df, column, mappings, salt_by)


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node``, its ``leader`` (lowest-hash neighbour or itself) and degree ``count``."""
    endpoints = [
        build_struct(draw=xxhash64(lit(seed), endpoint), node=col(endpoint))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min("offer")["node"].alias("leader"), count("*").alias("count")
    )


def _plan_hops(leaders: StagedResult) -> list[StagedResult]:
    return [leaders] * (_BROADCAST_HOPS if leaders.fits_broadcast else 1)


def _relabel_nodes(
    df: DataFrame,
    column: str,
    mappings: Sequence[StagedResult],
    salt_by: Sequence[str],
    degrees: StagedResult | None = None,
) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders, applying ``mappings`` in order."""
    counts = degrees and degrees.frame.select(col("node").alias(column), "count")
    for leaders in mappings:
        lookup = leaders.renamed(column, "_leader")
        joined = lookup_join(df, lookup, [column], salt_by=salt_by, counts=counts)
        df = joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
    return df


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops, duplicate edges and edges with a null endpoint."""
    canonical_edges = with_columns_once(edges, a=least("a", "b"), b=greatest("a", "b"))
    return canonical_edges.where("a <> b").distinct()
