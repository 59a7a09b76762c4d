"""Email campaign audience and identity resolution queries."""

from pyspark.sql import DataFrame, SparkSession

from statefold.plans import audience, identity
from statefold.queries.dates import NOW
from statefold.queries.sql_views import (
    normalize_email_sql,
    with_shared_views,
    is_valid_email_sql,
)
from statefold.queries.steps import upsert_state
from statefold.queries.workspace import read_history
from statefold.sources.dataset import read_consumers
from statefold.sources.outputs import publish
from statefold.staging import new_folder_path

_MAIL_TO = f"""CASE WHEN status = 'enabled' AND email_verification_status = 'verified'
    AND {is_valid_email_sql("email")} THEN {normalize_email_sql("email")} END"""


def _mailing_list_sql(table: str) -> str:
    return f"""(
    SELECT DISTINCT ON (mail_to) mail_to, id, name1, address_state,
        count(*) OVER (PARTITION BY mail_to) AS account_count
    FROM (SELECT *, {_MAIL_TO} AS mail_to FROM {table})
    WHERE mail_to IS NOT NULL ORDER BY updated_at DESC, id)"""


MAILABLE_AUDIENCE_SQL = with_shared_views(f"FROM {_mailing_list_sql('stored')}")


def mailable_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deduplicated, verified email addresses of enabled consumers.

    An address shared by several eligible accounts is assigned to the most recently updated one.
    """
    recipients = audience.mailing_list(read_consumers(spark, data_dir))
    return publish(recipients, new_folder_path(spark, "mailing-list"))


AUDIENCE_SYNC_DELTA_SQL = with_shared_views(f"""
    SELECT mail_to,
        CASE WHEN earlier.id IS NULL THEN 'add' WHEN later.id IS NULL THEN 'remove'
             ELSE 'reassign' END AS sync_action,
        earlier.id AS old_id, later.id AS new_id
    FROM {_mailing_list_sql("stored")} earlier
    FULL JOIN {_mailing_list_sql("upserted")} later USING (mail_to)
    WHERE earlier.id IS DISTINCT FROM later.id""")


def audience_sync_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses the mailing system must add, remove or reassign after the merge.

    Applying this delta to the previous mailing list produces the new one, avoiding a full
    export.
    """
    consumers = read_consumers(spark, data_dir)
    events = read_history(spark, data_dir)
    return audience.mailing_list_changes(consumers, events)


WINBACK_AUDIENCE_SQL = with_shared_views(f"""
    WITH accounts AS (SELECT *, {normalize_email_sql("email")} AS mail_to FROM upserted)
    SELECT DISTINCT ON (mail_to) mail_to, id, name1, disabled_at
    FROM accounts ANTI JOIN (FROM accounts WHERE status IN ('enabled', 'closed')) USING (mail_to)
    WHERE status = 'disabled' AND {is_valid_email_sql("email")}
        AND disabled_at <= TIMESTAMP '2025-01-01' - INTERVAL 90 DAY
    ORDER BY disabled_at DESC, id""")


def winback_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win-back campaign audience: consumers disabled for at least 90 days.

    Addresses are deduplicated, and any shared with an enabled or closed account are excluded.
    """
    return audience.winback_list(upsert_state(spark, data_dir), NOW)


AUDIENCE_SEGMENT_CUBE_SQL = f"""
    SELECT grouping(address_state, source, age_band)::INT AS rolled_up,
        address_state, source, age_band, count(*) AS consumer_count,
        count(*) FILTER (status = 'enabled') AS enabled_count,
        count(DISTINCT {_MAIL_TO}) AS address_count
    FROM (SELECT *, date_sub('year', date_of_birth, DATE '2025-01-01')::INT AS age,
              CASE WHEN date_of_birth <= '2025-01-01' THEN age // 10 * 10 END AS age_band
          FROM consumers)
    GROUP BY CUBE (address_state, source, age_band) HAVING count(*) > 0"""


def audience_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign segment sizes by state, source and age band, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask that distinguishes subtotals from null values: 4 for
    all states, 2 for all sources and 1 for all age bands.
    """
    return audience.segment_sizes(read_consumers(spark, data_dir), NOW.date())


def campaign_holdout_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mailing list with a deterministic 10% holdout flagged, stratified by state.

    The holdout group is not emailed and serves as the control for measuring campaign lift.
    """
    recipients = audience.mailing_list(read_consumers(spark, data_dir))
    return audience.with_holdout(recipients.select("mail_to", "id", "address_state"))


EMAIL_DOMAIN_HEALTH_SQL = f"""
    SELECT split_part({normalize_email_sql("email")}, '@', -1) AS domain, count(*) AS account_count,
        count(*) FILTER (email_verification_status = 'verified') AS verified_count,
        count(*) FILTER (email_verification_status = 'failed') AS failed_count,
        count(*) FILTER (status = 'closed') AS closed_count,
        count(DISTINCT {_MAIL_TO}) AS address_count,
        failed_count / nullif(verified_count + failed_count, 0) AS failure_rate
    FROM consumers WHERE {is_valid_email_sql("email")} GROUP BY 1"""


def email_domain_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mailable address counts and verification failure rates by email domain.

    Returns one row per domain. Malformed email addresses are excluded.
    """
    return audience.domain_health(read_consumers(spark, data_dir))


NEAR_DUPLICATE_CONSUMERS_SQL = """
    WITH people AS (
        SELECT id, date_of_birth, address_zip, replace(lower(name1), ' ', '') AS name
        FROM consumers WHERE name <> '')
    SELECT a.id AS id_a, b.id AS id_b, (a.name <> b.name)::INT AS name_distance,
        coalesce(a.address_zip = b.address_zip, false) AS same_zip
    FROM people a JOIN people b ON a.date_of_birth = b.date_of_birth AND a.id < b.id
    WHERE abs(length(a.name) - length(b.name)) <= 1 AND list_bool_or([
        a.name[:i] = b.name[:i] AND (a.name[i + 2:] IN (b.name[i + 1:], b.name[i + 2:])
                                     OR a.name[i + 1:] = b.name[i + 2:])
        FOR i IN range(length(a.name) + 1)])"""


def near_duplicate_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with the same date of birth and a fuzzy name match.

    Names match within an edit distance of one, ignoring case and spaces. Such accounts probably
    belong to the same person.
    """
    return identity.find_near_duplicates(read_consumers(spark, data_dir))


_CLUSTERED = f"""
    WITH RECURSIVE contacts AS (
        SELECT id, unnest(['e' || {normalize_email_sql("email")}, CASE WHEN regexp_matches(phone, '[1-9]')
            THEN 'p' || regexp_replace(phone, '[^0-9]', '', 'g') END]) AS contact
        FROM stored),
    reach AS (
        SELECT contact, min(id) AS origin FROM contacts GROUP BY contact
        UNION
        SELECT next.contact, origin
        FROM reach JOIN contacts USING (contact) JOIN contacts next USING (id)),
    clustered AS (
        SELECT id, coalesce(min(origin), id) AS cluster_id
        FROM contacts LEFT JOIN reach USING (contact) GROUP BY id)"""

IDENTITY_CLUSTERS_SQL = with_shared_views(f"""{_CLUSTERED}
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clustered""")


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into connected components by shared email address or phone number.

    Returns one row per account with its cluster's minimum id and size. Empty contact values and
    all-zero phone numbers are ignored.
    """
    return identity.assign_clusters(read_consumers(spark, data_dir))


MERGED_CONSUMER_RECORDS_SQL = with_shared_views(f"""{_CLUSTERED}
    SELECT cluster_id, arg_min(id, turn) AS primary_id, arg_min(status, turn) AS status,
        arg_min(email, turn) FILTER (trim(email, ' ') <> '') AS email,
        arg_min(phone, turn) FILTER (trim(phone, ' ') <> '') AS phone,
        arg_min(name1, turn) FILTER (trim(name1, ' ') <> '') AS name1,
        arg_min(date_of_birth, turn) FILTER (date_of_birth IS NOT NULL) AS date_of_birth,
        count(*) AS account_count, min(created_at) AS created_at,
        bool_and(status = 'enabled') AS all_enabled
    FROM (SELECT *, row_number() OVER (ORDER BY updated_at DESC, id) AS turn
          FROM stored JOIN clustered USING (id))
    GROUP BY cluster_id""")


def merged_consumer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per cluster of linked accounts.

    Each field comes from the most recently updated account that has a value for it, so each person
    is contacted once using the best available data.
    """
    return identity.build_golden_records(read_consumers(spark, data_dir))
