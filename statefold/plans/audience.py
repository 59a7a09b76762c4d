"""Mailing lists and audience reports built from the consumer table."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    day,
    grouping_id,
    inline,
    lit,
    month,
    struct,
    substring_index,
    unix_micros,
    when,
    xxhash64,
    year,
)

from statefold.functions.contacts import (
    FAILED,
    VERIFIED,
    normalise_email,
    is_valid_email,
)
from statefold.functions.status import CLOSED, DISABLED, ENABLED
from statefold.functions.times import timestamp_literal
from statefold.functions.values import build_struct
from statefold.operators.merge import before_image
from statefold.operators.timeline import Timeline, aggregate_over_key, row_number_scan
from statefold.plans.state import apply_events


def mail_to(prefix: str = "") -> Column:
    """Return the normalised email if valid, verified and on an enabled account, otherwise null."""
    email = col(f"{prefix}email")
    is_mailable = (
        (col(f"{prefix}status") == ENABLED)
        & (col(f"{prefix}email_verification_status") == VERIFIED)
        & is_valid_email(email)
    )
    return when(is_mailable, normalise_email(email))


def recency_sort_key(time_col: str, *columns: str) -> Column:
    """Build a struct with ``id`` and ``columns`` that sorts newest first, then by lowest id."""
    return struct((-unix_micros(time_col)).alias("age"), "id", *columns)


def mailing_list(consumers: DataFrame) -> DataFrame:
    """Return one row per mailable address, with its most recently updated account."""
    return (
        consumers.withColumn("mail_to", mail_to())
        .where("mail_to IS NOT NULL")
        .groupBy("mail_to")
        .agg(
            F.min(recency_sort_key("updated_at", "name1", "address_state")).alias(
                "owner"
            ),
            count("*").alias("account_count"),
        )
        .select(
            "mail_to", "owner.id", "owner.name1", "owner.address_state", "account_count"
        )
    )


def mailing_list_changes(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Return the addresses to add, remove or reassign after merging ``events``.

    Each account emits its before and after address, so a single aggregation builds both lists.
    """
    address_versions = array(
        build_struct(
            mail_to=mail_to("old."), updated_at=col("old.updated_at"), is_old=True
        ),
        build_struct(mail_to=mail_to(), updated_at=col("updated_at"), is_old=False),
    )
    is_old = col("is_old")
    old_id = col("old_id")
    new_id = col("new_id")
    owners = (
        apply_events(stored, events, old=before_image())
        .select("id", inline(address_versions))
        .where("mail_to IS NOT NULL")
        .groupBy("mail_to")
        .agg(
            F.min(when(is_old, recency_sort_key("updated_at")))["id"].alias("old_id"),
            F.min(when(~is_old, recency_sort_key("updated_at")))["id"].alias("new_id"),
        )
    )
    action = (
        when(old_id.isNull(), "add")
        .when(new_id.isNull(), "remove")
        .otherwise("reassign")
    )
    return owners.where(~old_id.eqNullSafe(new_id)).select(
        "mail_to", action.alias("sync_action"), "old_id", "new_id"
    )


def winback_list(
    consumers: DataFrame, now: datetime, disabled_for: timedelta = timedelta(days=90)
) -> DataFrame:
    """Return long-disabled consumers' addresses not shared with an enabled or closed account."""
    status = col("status")
    is_candidate = (
        (status == DISABLED)
        & is_valid_email(col("email"))
        & (col("disabled_at") <= timestamp_literal(now - disabled_for))
    )
    candidate = when(
        is_candidate, recency_sort_key("disabled_at", "name1", "disabled_at")
    )
    return (
        consumers.groupBy(normalise_email(col("email")).alias("mail_to"))
        .agg(
            F.min(candidate).alias("chosen"),
            F.max(status.isin(ENABLED, CLOSED)).alias("taken"),
        )
        .where("chosen IS NOT NULL AND NOT taken")
        .select("mail_to", "chosen.id", "chosen.name1", "chosen.disabled_at")
    )


def segment_sizes(consumers: DataFrame, today: date) -> DataFrame:
    """Count total and enabled consumers and mailable addresses, cubed by state, source and age."""
    dob = col("date_of_birth")
    is_before_birthday = month(dob) * 100 + day(dob) > today.month * 100 + today.day
    age = today.year - year(dob) - is_before_birthday.cast("int")
    enriched = consumers.withColumns(
        {"age_band": when(dob <= today, age - age % 10), "mail_to": mail_to()}
    )
    sizes = enriched.cube("address_state", "source", "age_band").agg(
        count("*").alias("consumer_count"),
        count_if(col("status") == ENABLED).alias("enabled_count"),
        count_distinct("mail_to").alias("address_count"),
        grouping_id().cast("int").alias("rolled_up"),
    )
    return sizes.select("rolled_up", *sizes.columns[:-1])


def domain_health(consumers: DataFrame) -> DataFrame:
    """Count accounts and mailable addresses by email domain, with the verification failure rate.

    A high ``failure_rate`` indicates a domain whose bounces would hurt the sender's reputation.
    """
    email = col("email")
    verification_status = col("email_verification_status")
    return (
        consumers.where(is_valid_email(email))
        .groupBy(substring_index(normalise_email(email), "@", -1).alias("domain"))
        .agg(
            count("*").alias("account_count"),
            count_if(verification_status == VERIFIED).alias("verified_count"),
            count_if(verification_status == FAILED).alias("failed_count"),
            count_if(col("status") == CLOSED).alias("closed_count"),
            count_distinct(mail_to()).alias("address_count"),
        )
        .selectExpr(
            "*",
            "try_divide(failed_count, verified_count + failed_count) AS failure_rate",
        )
    )


def with_holdout(
    audience: DataFrame, one_in: int = 10, campaign: str = ""
) -> DataFrame:
    """Flag exactly one in ``one_in`` addresses per state, rounded down, as the control group.

    Addresses are sampled in hash order, so the selection is deterministic, largely stable as the
    audience changes, and independent for each ``campaign``.
    """
    hashed = audience.withColumn("draw", xxhash64(lit(campaign), "mail_to"))
    ranked = Timeline.of(hashed, ["address_state"], ["draw", "mail_to"]).annotate(
        turn=row_number_scan(), stratum_size=aggregate_over_key(F.sum, lit(1))
    )
    is_holdout = col("turn") * one_in <= col("stratum_size")
    return ranked.rows().select(*audience.columns, is_holdout.alias("holdout"))
