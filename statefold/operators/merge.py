"""Rule-based upserts, where the type of a change determines which columns it can overwrite."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    expr,
    lit,
    struct,
    when,
)

from statefold.functions.values import alias_columns
from statefold.operators.timeline import (
    Timeline,
    lead_scan,
    last_non_null,
    row_number_scan,
)

# Column listing the names of the rules that apply to a routed change.
RULES = "rules"
# Column flagging whether an effective change is an insert.
IS_NEW = "is_new"


@dataclass(frozen=True)
class UpdateRule:
    """Changes that match the SQL ``condition`` overwrite ``columns``, even with nulls."""

    name: str
    condition: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class MergePolicy:
    """Rules for merging changes into a table with one row per ``key``.

    A change uses the first rule it matches, and is inserted with all columns if its key is new.
    Changes with no matching rule or a null key are ignored. ``guard`` is an SQL condition on
    ``stored.<column>`` and ``change.<column>`` that every update must also satisfy.
    """

    key: str
    rules: tuple[UpdateRule, ...]
    guard: str = "true"

    def rule_name(self) -> Column:
        """Return the name of the first rule a change matches, or null if none matches."""
        return coalesce(*[when(expr(rule.condition), rule.name) for rule in self.rules])

    def rules_setting(self, column: str) -> list[UpdateRule]:
        """Return the rules that overwrite ``column``."""
        return [rule for rule in self.rules if column in rule.columns]


def route_changes(changes: DataFrame, policy: MergePolicy) -> DataFrame:
    """Return the changes that match a rule, with the rule names in the ``rules`` column."""
    return _with_rules(changes, policy).where(col(RULES).isNotNull())


def compact_changes(
    changes: DataFrame, policy: MergePolicy, order_by: Sequence[str]
) -> DataFrame:
    """Compact each key's changes into one, equivalent to merging them in ``order_by`` order.

    Each column takes its value from the last change whose rule sets it, falling back to the first
    change, which would have inserted the row. Any number of sequential merges therefore costs one
    aggregation and one join.
    """
    matched_rule, group_aggs = col(RULES)[0], {}
    for rules, columns in _columns_by_rules(changes.drop(*order_by), policy).items():
        change = struct(*order_by, struct(*columns).alias("_values"))
        last_or_first = coalesce(
            F.max(when(matched_rule.isin(*rules), change)), F.min(change)
        )
        group_aggs[f"_group{len(group_aggs)}"] = last_or_first["_values"]

    applied = [
        when(bool_or(matched_rule == rule.name), rule.name) for rule in policy.rules
    ]
    return (
        route_changes(changes, policy)
        .groupBy(policy.key)
        .agg(*alias_columns(group_aggs), array_compact(array(*applied)).alias(RULES))
        .select(policy.key, *[f"{group}.*" for group in group_aggs], RULES)
    )


def row_versions(
    changes: DataFrame, policy: MergePolicy, order_by: Sequence[str]
) -> DataFrame:
    """Return the row version after each change, as if merged in order into an empty table.

    ``order_by`` must start with a timestamp and be unique within a key. ``valid_to`` is the next
    change's timestamp, or null for the latest version.
    """
    is_insert = col("_turn") == 1
    matched_rule = col(RULES)[0]
    groups = {}
    for rules, columns in _columns_by_rules(changes.drop(*order_by), policy).items():
        writes_group = is_insert | matched_rule.isin(*rules)
        groups[f"_group{len(groups)}"] = when(writes_group, struct(*columns))

    previous_values = {f"{group}_before": last_non_null(group) for group in groups}
    return (
        Timeline.of(route_changes(changes, policy), [policy.key], order_by)
        .annotate(_turn=row_number_scan(), valid_to=lead_scan(order_by[0]))
        .with_columns(**groups)
        .annotate(**previous_values)
        .with_columns(**{group: coalesce(group, f"{group}_before") for group in groups})
        .rows()
        .select(policy.key, *[f"{group}.*" for group in groups], "valid_to")
    )


def upsert(
    stored: DataFrame, changes: DataFrame, policy: MergePolicy, **extra_cols: Column
) -> DataFrame:
    """Return ``stored`` with ``changes`` merged in, using one join for all updates and inserts.

    Both sides must have at most one row per key, so the join cannot be skewed. ``extra_cols`` are
    computed from the same join and can reference ``stored.<column>`` and ``change.<column>``.
    """
    joined = _join_stored_and_changes(
        stored, _with_rules(changes, policy), policy.key, "full"
    )
    filtered = joined.where(
        f"stored.{policy.key} IS NOT NULL OR change.{RULES} IS NOT NULL"
    )
    return filtered.select(
        *_merged_columns(stored.columns, policy), *alias_columns(extra_cols)
    )


def effective_changes(
    stored: DataFrame, changes: DataFrame, policy: MergePolicy, partition_col: str
) -> DataFrame:
    """Return the routed changes that insert a row or modify a value, with an ``is_new`` flag.

    ``partition_col`` keeps its stored value for existing rows and must not be set by any rule.
    """
    routed = route_changes(changes, policy)
    differs = [
        f"NOT ({_merged_value(name, policy)} <=> stored.{name})"
        for name in stored.columns
    ]
    return (
        _join_stored_and_changes(stored.hint("merge"), routed, policy.key, "right")
        .where(" OR ".join(differs))
        .select(
            *[f"change.{name}" for name in routed.columns if name != partition_col],
            *_merged_columns([partition_col], policy),
            col(f"stored.{policy.key}").isNull().alias(IS_NEW),
        )
    )


def before_image() -> Column:
    """Return the pre-merge row as an extra :func:`upsert` column; fields are null for new keys."""
    return struct("stored.*")


def update(stored: DataFrame, changes: DataFrame, policy: MergePolicy) -> DataFrame:
    """Return only the stored rows matched by a change, updated as in :func:`upsert`."""
    joined = _join_stored_and_changes(
        stored, route_changes(changes, policy), policy.key, "inner"
    )
    return joined.select(*_merged_columns(stored.columns, policy))


def build_merge_sql(
    table: str, source_view: str, columns: Sequence[str], policy: MergePolicy
) -> str:
    """Build SQL to :func:`upsert` the routed changes in ``source_view`` into ``table`` in place."""
    assignments = [
        f"{name} = {_merged_value(name, policy)}"
        for name in columns
        if policy.rules_setting(name)
    ]
    return f"""
        MERGE INTO {table} AS stored USING {source_view} AS change
        ON stored.{policy.key} = change.{policy.key}
        WHEN MATCHED AND ({policy.guard}) THEN UPDATE SET {", ".join(assignments)}
        WHEN NOT MATCHED THEN INSERT ({", ".join(columns)})
        VALUES ({", ".join(f"change.{name}" for name in columns)})
    """


def merge_actions(
    stored: DataFrame, changes: DataFrame, policy: MergePolicy, *columns: str
) -> DataFrame:
    """Return the action :func:`upsert` would take for each key.

    ``merge_action`` is ``<rule>_insert``, ``<rule>_update``, ``ignored`` for a change that is not
    applied, or ``untouched`` for a stored row with no change. ``columns`` come from the stored row
    if it exists, otherwise from the change.
    """
    rule = col(RULES)[0]
    is_new = col(f"stored.{policy.key}").isNull()
    action = (
        when(col(f"change.{policy.key}").isNull(), "untouched")
        .when(is_new, concat(rule, lit("_insert")))
        .when(expr(policy.guard), concat(rule, lit("_update")))
    )
    output_cols = [
        when(is_new, col(f"change.{name}")).otherwise(col(f"stored.{name}")).alias(name)
        for name in (policy.key, *columns)
    ]
    return _join_stored_and_changes(
        stored, _with_rules(changes, policy), policy.key, "full"
    ).select(*output_cols, coalesce(action, lit("ignored")).alias("merge_action"))


def _with_rules(changes: DataFrame, policy: MergePolicy) -> DataFrame:
    """Drop null keys and add ``rules`` (null if no rule matches), unless already routed."""
    if RULES in changes.columns:
        return changes
    rule = policy.rule_name()
    keyed = changes.where(col(policy.key).isNotNull())
    return keyed.withColumn(RULES, when(rule.isNotNull(), array(rule)))


def _columns_by_rules(
    changes: DataFrame, policy: MergePolicy
) -> dict[tuple[str, ...], list[str]]:
    """Group the non-key columns by the set of rules that overwrite them."""
    if policy.guard != MergePolicy.guard:
        raise ValueError(
            "Guarded changes depend on the stored row and cannot be combined."
        )
    groups: dict[tuple[str, ...], list[str]] = {}
    for name in changes.drop(policy.key).columns:
        groups.setdefault(
            tuple(rule.name for rule in policy.rules_setting(name)), []
        ).append(name)
    return groups


def _merged_columns(columns: Sequence[str], policy: MergePolicy) -> list[Column]:
    return [expr(f"{_merged_value(name, policy)} AS {name}") for name in columns]


def _merged_value(column: str, policy: MergePolicy) -> str:
    update_conditions = [
        f"array_contains(change.{RULES}, '{rule.name}') AND ({policy.guard})"
        for rule in policy.rules_setting(column)
    ]
    should_overwrite = " OR ".join([f"stored.{policy.key} IS NULL", *update_conditions])
    return f"if({should_overwrite}, change.{column}, stored.{column})"


def _join_stored_and_changes(
    stored: DataFrame, changes: DataFrame, key: str, how: str
) -> DataFrame:
    join_condition = col(f"stored.{key}") == col(f"change.{key}")
    return stored.alias("stored").join(changes.alias("change"), join_condition, how)
