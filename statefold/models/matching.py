"""Unsupervised record linkage: estimate the probability that two accounts belong to one person.

Implements the Fellegi-Sunter model with Winkler's third class. Each account pair represents the
same person, two members of a household, or two unrelated people, and each class has its own
per-field agreement probabilities. Spark generates and compares candidate pairs and counts their
agreement patterns. There are 1,280 possible patterns, so fitting time is independent of table size.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    trim,
    when,
    xxhash64,
)

from statefold.functions.contacts import (
    normalise_email,
    normalise_name,
    normalise_phone,
)
from statefold.functions.values import any_of, hash_columns, alias_columns
from statefold.operators.columns import with_suffix
from statefold.operators.joins import lookup_join
from statefold.operators.pairs import expand_member_pairs, find_single_edit_pairs
from statefold.staging import StagedResult, stage

FIELDS = ("name", "date_of_birth", "address", "email", "phone")

# Per-field comparison outcomes. "common" is a match on a placeholder, such as a shop's email.
COMPARISON_LEVELS = ("missing", "different", "close", "common", "same")

# A value is a placeholder if its account count exceeds this multiple of the field's average.
_PLACEHOLDER_FACTOR = 20

# Profiles are compared if they share an address, email or phone, or any two fields. Unrelated
# people share placeholders, so a block requires a name or at least one non-placeholder value.
_BLOCKING_KEYS = (("address",), ("email",), ("phone",), *combinations(FIELDS, 2))
_LINK_COLUMNS = ("group_a", "size_a", "group_b", "size_b")

# Initial agreement rates per class, in FIELDS order. They define the three classes and act as
# a prior equivalent to _PRIOR_WEIGHT observed pairs.
_INITIAL_AGREEMENT_RATES = {
    "one person": (0.9, 0.9, 0.7, 0.5, 0.5),
    "one household": (0.02, 0.02, 0.9, 0.1, 0.3),
    "strangers": (0.02, 0.02, 0.02, 0.3, 0.3),
}
_PRIOR_WEIGHT = 10
_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-9


def match_probabilities(
    consumers: DataFrame, *, expand_copies: bool = True
) -> DataFrame:
    """Return candidate account pairs with per-field comparison levels and ``match_probability``.

    Accounts that match on every field are deduplicated into one profile and compared once. All
    profile pairs within a block are scored, as are pairs whose names are one edit apart and that
    share any other field. Ids affect neither candidate generation nor scoring.

    The number of pairs is quadratic in a profile's account count. If ``expand_copies`` is false,
    the minimum id represents its profile in pairs with other profiles, and each duplicate account
    appears once, as ``id_b`` paired with that id in a row flagged ``is_copy``. That row applies to
    any two accounts in the profile, so every pair's score can still be looked up.
    """
    accounts = stage(
        _normalise_match_fields(consumers).withColumn("group", hash_columns(*FIELDS))
    ).frame
    profiles = stage(_build_profiles(accounts))
    comparisons = stage(
        _compare_profiles(stage(_candidate_pairs(profiles.frame)).frame, profiles)
    ).frame
    agreement_cols = [f"{field}_agreement" for field in FIELDS]

    pattern_counts = sorted(comparisons.groupBy(*agreement_cols).count().collect())
    patterns = np.array(
        [
            [COMPARISON_LEVELS.index(level) for level in row[:-1]]
            for row in pattern_counts
        ],
        int,
    )
    priors, level_probs = fit_mixture(
        patterns.reshape(-1, len(FIELDS)), [row[-1] for row in pattern_counts]
    )

    likelihoods = []
    for prior, probs_by_field in zip(
        priors.tolist(), level_probs.tolist(), strict=True
    ):
        likelihood = lit(prior)
        for agreement_col, probs_by_level in zip(
            agreement_cols, probs_by_field, strict=True
        ):
            likelihood *= map_from_arrays(
                lit(list(COMPARISON_LEVELS)), lit(probs_by_level)
            )[col(agreement_col)]
        likelihoods.append(likelihood)
    scored = comparisons.withColumn(
        "match_probability", likelihoods[0] / sum(likelihoods)
    )

    members = accounts.select("id", "group")
    if expand_copies:
        members_with_size = lookup_join(
            members, profiles.renamed("group", "size"), ["group"], salt_by=["id"]
        )
        pairs = expand_member_pairs(scored, members_with_size, "id")
        flag_cols = []
    else:
        pairs = _representative_and_duplicate_pairs(scored, members, profiles)
        flag_cols = ["is_copy"]
    return pairs.select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        *agreement_cols,
        "match_probability",
        *flag_cols,
    )


def fit_mixture(
    patterns: np.ndarray, counts: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation maximisation on patterns of comparison level indices, weighted by ``counts``.

    Returns the class priors and each class's probabilities by field and level. Missing values
    are uninformative, so their likelihood is 1 for every class.
    """
    agreement_rates = np.array(list(_INITIAL_AGREEMENT_RATES.values()))[:, :, None]
    placeholder_probs = np.array([0, 0, 0, 0.05, 0])
    initial_probs = (
        agreement_rates * [0, 0, 0.15, 0, 0.8]
        + (1 - agreement_rates) * [0, 0.95, 0, 0, 0]
        + placeholder_probs
    )
    one_hot = np.eye(len(COMPARISON_LEVELS))[patterns]
    is_missing = np.array(COMPARISON_LEVELS) == "missing"

    priors = np.full(len(initial_probs), 1 / len(initial_probs))
    level_probs = initial_probs + is_missing
    for _ in range(_MAX_ITERATIONS):
        joint_probs = priors * np.einsum("pfl,kfl->pkf", one_hot, level_probs).prod(
            axis=2
        )
        expected_counts = (
            joint_probs
            / joint_probs.sum(axis=1, keepdims=True)
            * np.array(counts)[:, None]
        )
        level_counts = (
            np.einsum("pk,pfl->kfl", expected_counts, one_hot * ~is_missing)
            + _PRIOR_WEIGHT * initial_probs
        )
        previous_probs = level_probs
        level_probs = (
            level_counts / level_counts.sum(axis=2, keepdims=True) + is_missing
        )
        priors = (expected_counts.sum(axis=0) + 1) / (
            expected_counts.sum() + len(initial_probs)
        )
        if np.abs(level_probs - previous_probs).max() < _CONVERGENCE_TOLERANCE:
            break
    return priors, level_probs


def _normalise_match_fields(consumers: DataFrame) -> DataFrame:
    street = normalise_name(col("address_line1"))
    address = when(street.isNotNull(), concat_ws("|", street, trim("address_zip")))
    return consumers.select(
        "id",
        normalise_name(col("name1")).alias("name"),
        "date_of_birth",
        address.alias("address"),
        normalise_email(col("email")).alias("email"),
        normalise_phone(col("phone")).alias("phone"),
    )


def _fingerprint(*fields: str) -> Column:
    """Hash the names and values of ``fields``, returning null if any value is null."""
    all_non_null = ~any_of(col(field).isNull() for field in fields)
    return when(all_non_null, xxhash64(lit(" ".join(fields)), *fields))


def _build_profiles(accounts: DataFrame) -> DataFrame:
    """Return one row per ``group`` with its ``size``, ``least_id``, fields and placeholder flags."""
    profiles = (
        accounts.groupBy("group", *FIELDS)
        .agg(count("*").alias("size"), F.min("id").alias("least_id"))
        .select("group", "size", "least_id", *FIELDS)
    )
    placeholders = stage(_find_placeholder_values(accounts))
    for field in FIELDS:
        fingerprinted = profiles.withColumn("value", _fingerprint(field))
        joined = lookup_join(
            fingerprinted,
            placeholders,
            ["value"],
            salt_by=["group"],
            counts=placeholders.frame,
        )
        is_placeholder = col("count").isNotNull().alias(f"common_{field}")
        profiles = joined.select(*profiles.columns, is_placeholder)
    return profiles


def _find_placeholder_values(accounts: DataFrame) -> DataFrame:
    """Return the fingerprint and account ``count`` of each abnormally frequent value."""
    fingerprints = posexplode(array(*map(_fingerprint, FIELDS)))
    value_counts = (
        accounts.select(fingerprints.alias("field", "value"))
        .where("value IS NOT NULL")
        .groupBy("field", "value")
        .count()
    )
    # Safe to broadcast: one row per field.
    avg_counts = broadcast(
        value_counts.groupBy("field").agg(avg("count").alias("usual"))
    )
    frequent_values = value_counts.join(avg_counts, "field").where(
        f"count > usual * {_PLACEHOLDER_FACTOR}"
    )
    return frequent_values.select("value", "count")


def _candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Generate candidate profile pairs by blocking, as ``group_a`` and ``group_b``."""

    def build_blocking_key(fields: tuple[str, ...]) -> Column:
        is_selective = any_of(
            lit(field == "name") | ~col(f"common_{field}") for field in fields
        )
        return when(is_selective, _fingerprint(*fields))

    block_entries = profiles.select(
        col("group").alias("profile"),
        explode(array(*map(build_blocking_key, _BLOCKING_KEYS))).alias("group"),
    ).where("group IS NOT NULL")
    blocks = stage(block_entries.groupBy("group").count())
    block_sizes = blocks.renamed("group", "size")
    members = lookup_join(
        block_entries, block_sizes, ["group"], salt_by=["profile"], counts=blocks.frame
    )
    intra_block_links = (
        block_sizes.frame.where("size > 1")
        .select(["group", "size"] * 2)
        .toDF(*_LINK_COLUMNS)
    )
    pairs = expand_member_pairs(
        intra_block_links.union(_fuzzy_name_links(profiles)),
        stage(members).frame,
        "profile",
    )

    pair_cols = ("profile_a", "profile_b")
    self_pairs = profiles.where("size > 1").select("group", "group")
    distinct_pairs = pairs.select(least(*pair_cols), greatest(*pair_cols)).distinct()
    return distinct_pairs.union(self_pairs).toDF("group_a", "group_b")


def _fuzzy_name_links(profiles: DataFrame) -> DataFrame:
    """Link (name, field) blocks that share the field value and have names one edit apart."""
    contexts = [
        struct(
            _fingerprint("name", field).alias("group"),
            _fingerprint(field).alias("context"),
        )
        for field in FIELDS[1:]
    ]
    name_blocks = stage(
        profiles.select("name", inline(array(*contexts)))
        .where("group IS NOT NULL")
        .groupBy("group", "context", "name")
        .agg(count("*").alias("size"))
    )
    return find_single_edit_pairs(
        name_blocks.frame, "group", "name", within=["context"]
    ).select(*_LINK_COLUMNS)


def _compare_profiles(pairs: DataFrame, profiles: StagedResult) -> DataFrame:
    """Add profile sizes, minimum ids and per-field comparison levels to each pair."""
    for side, other_side in ("ab", "ba"):
        side_profiles = profiles.narrowed(with_suffix(profiles.frame, side))
        pairs = lookup_join(
            pairs, side_profiles, [f"group_{side}"], salt_by=[f"group_{other_side}"]
        )

    def compare_field(field: str) -> Column:
        a, b = col(f"{field}_a"), col(f"{field}_b")
        exact_match_level = when(col(f"common_{field}_a"), "common").otherwise("same")
        level = when(a.isNull() | b.isNull(), "missing").when(a == b, exact_match_level)
        if field == "name":
            level = level.when(levenshtein(a, b, 1) == 1, "close")
        return level.otherwise("different")

    levels = {f"{field}_agreement": compare_field(field) for field in FIELDS}
    return pairs.select(
        *_LINK_COLUMNS, "least_id_a", "least_id_b", *alias_columns(levels)
    )


def _representative_and_duplicate_pairs(
    scored: DataFrame, members: DataFrame, profiles: StagedResult
) -> DataFrame:
    """Pair distinct profiles by minimum id, and each duplicate with its profile's minimum id."""
    pairs = scored.withColumnsRenamed({"least_id_a": "id_a", "least_id_b": "id_b"})
    pairs = pairs.withColumn("is_copy", col("group_a") == col("group_b"))
    duplicate_pairs = lookup_join(
        members.withColumnsRenamed({"id": "id_b", "group": "group_b"}),
        stage(pairs.where("is_copy").drop("id_b")),
        ["group_b"],
        "inner",
        col("id_a") < col("id_b"),
        salt_by=["id_b"],
        counts=profiles.renamed("group_b", "count").frame,
    )
    return pairs.where("NOT is_copy").unionByName(duplicate_pairs)
