"""Identity resolution: link accounts that belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from statefold.functions.contacts import (
    normalise_email,
    normalise_name,
    normalise_phone,
)
from statefold.functions.status import ENABLED
from statefold.functions.values import is_blank, alias_columns, build_struct
from statefold.operators.components import with_component
from statefold.operators.joins import lookup_join
from statefold.operators.pairs import expand_member_pairs, find_single_edit_pairs
from statefold.plans.audience import recency_sort_key
from statefold.staging import stage

_SURVIVORSHIP_COLUMNS = ("email", "phone", "name1", "date_of_birth")


def group_by_birth_date_and_name(accounts: DataFrame) -> DataFrame:
    """Stage one row per ``date_of_birth`` and ``name``, using the minimum id as ``group``."""
    return stage(
        accounts.where("date_of_birth IS NOT NULL AND name IS NOT NULL")
        .groupBy("date_of_birth", "name")
        .agg(F.min("id").alias("group"), count("*").alias("size"))
    ).frame


def find_near_duplicates(consumers: DataFrame) -> DataFrame:
    """Find account pairs with the same birth date and a name edit distance of at most one.

    Matching runs on distinct names, and only matching names are expanded into account pairs. A
    placeholder birth date shared by millions of accounts therefore costs no more than any other.
    """
    match_keys = ["date_of_birth", "name"]
    accounts = consumers.select(
        "id", "date_of_birth", normalise_name(col("name1")).alias("name"), "address_zip"
    )
    groups = group_by_birth_date_and_name(accounts)
    exact_matches = groups.where("size > 1").select(
        *[col(name).alias(f"{name}_{side}") for side in "ab" for name in groups.columns]
    )
    fuzzy_matches = find_single_edit_pairs(
        groups, "group", "name", within=["date_of_birth"]
    )
    group_pairs = stage(exact_matches.unionByName(fuzzy_matches)).frame

    pair_sides = [
        build_struct(**{name: col(f"{name}_{side}") for name in groups.columns})
        for side in "ab"
    ]
    matched_groups = stage(group_pairs.select(inline(array(*pair_sides))).distinct())
    matched_accounts = lookup_join(
        accounts, matched_groups, match_keys, "inner", salt_by=["id"]
    )
    members = stage(matched_accounts.drop(*match_keys)).frame
    account_pairs = expand_member_pairs(
        group_pairs.select("group_a", "size_a", "group_b", "size_b"), members, "id"
    )
    return account_pairs.select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        (col("group_a") != col("group_b")).cast("int").alias("name_distance"),
        expr("(address_zip_a = address_zip_b) IS TRUE").alias("same_zip"),
    )


def assign_clusters(consumers: DataFrame) -> DataFrame:
    """Cluster accounts by shared contacts, labelling each with its cluster's minimum id and size."""
    linked, unlinked = _split_linked_and_unlinked(consumers, "id")
    cluster_stats = stage(
        linked.groupBy("cluster").agg(
            F.min("id").alias("cluster_id"), count("*").alias("cluster_size")
        )
    )
    cluster_sizes = cluster_stats.frame.withColumnRenamed("cluster_size", "count")
    clustered = lookup_join(
        linked, cluster_stats, ["cluster"], salt_by=["id"], counts=cluster_sizes
    )
    singletons = unlinked.select("id", col("id").alias("cluster_id"), lit(1))
    return clustered.drop("cluster").union(singletons)


def build_golden_records(consumers: DataFrame) -> DataFrame:
    """Build one golden record per cluster from the most recent non-blank value of each field."""
    non_blank_columns = {
        name: when(~is_blank(col(name).cast("string")), col(name))
        for name in _SURVIVORSHIP_COLUMNS
    }
    is_enabled = col("status") == ENABLED
    linked, unlinked = _split_linked_and_unlinked(
        consumers, "id", "status", "created_at", "updated_at", *non_blank_columns
    )

    def get_latest_value(name: str) -> Column:
        sort_key = when(
            non_blank_columns[name].isNotNull(), recency_sort_key("updated_at", name)
        )
        return F.min(sort_key)[name].alias(name)

    primary_account = F.min(recency_sort_key("updated_at", "status"))
    merged = linked.groupBy("cluster").agg(
        F.min("id").alias("cluster_id"),
        primary_account["id"].alias("primary_id"),
        primary_account["status"].alias("status"),
        *map(get_latest_value, non_blank_columns),
        count("*").alias("account_count"),
        F.min("created_at").alias("created_at"),
        bool_and(is_enabled).alias("all_enabled"),
    )
    singletons = unlinked.select(
        col("id").alias("cluster_id"),
        col("id").alias("primary_id"),
        "status",
        *alias_columns(non_blank_columns),
        lit(1).alias("account_count"),
        "created_at",
        is_enabled.alias("all_enabled"),
    )
    return merged.drop("cluster").unionByName(singletons)


def _split_linked_and_unlinked(
    consumers: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``columns`` for accounts that share a contact (with ``cluster``) and for the rest.

    Shared contacts are the graph's nodes, and an account is an edge if both its email and phone
    are shared. An email used by a million accounts is therefore one node rather than half a
    trillion pairs, and the many accounts with no shared contact are excluded from the graph.
    """
    contacts = consumers.select(
        *columns,
        concat(lit("e"), normalise_email(col("email"))).alias("email_contact"),
        concat(lit("p"), normalise_phone(col("phone"))).alias("phone_contact"),
    )
    all_contacts = contacts.select(
        explode(array("email_contact", "phone_contact")).alias("contact")
    )
    shared_contacts = (
        all_contacts.where("contact IS NOT NULL")
        .groupBy("contact")
        .count()
        .where("count > 1")
    )
    # Staging materialises the non-deterministic ids, so retried tasks see the same nodes.
    node_id = monotonically_increasing_id().alias("node")
    nodes = stage(shared_contacts.select("contact", node_id, "count"))

    for contact_col, node_col in (("email_contact", "a"), ("phone_contact", "b")):
        contact_counts = nodes.frame.withColumnRenamed("contact", contact_col)
        contacts = lookup_join(
            contacts,
            nodes.renamed(contact_col, node_col),
            [contact_col],
            salt_by=["id"],
            counts=contact_counts,
        ).drop(contact_col)
    accounts = stage(contacts).frame
    nodes.release()
    initial_clusters = accounts.select(*columns, coalesce("a", "b").alias("cluster"))
    linked = initial_clusters.where("cluster IS NOT NULL")
    unlinked = initial_clusters.where("cluster IS NULL")
    labelled = with_component(
        linked, "cluster", accounts.select("a", "b"), salt_by=["id"]
    )
    return labelled, unlinked.drop("cluster")
