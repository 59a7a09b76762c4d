"""Consumer history queries: status periods and reports derived from periods and events."""

from pyspark.sql import DataFrame, SparkSession

from statefold.plans import activity, history, rebuild
from statefold.queries.dates import FIRST_DAY, LAST_DAY, NOW
from statefold.queries.sql_views import (
    normalize_email_sql,
    with_shared_views,
    day_status_grid_sql,
    row_versions_sql,
)
from statefold.sources.dataset import read_consumers, read_event_log

STATUS_HISTORY_SQL = with_shared_views(
    "SELECT id, period_no, status, valid_from, valid_to FROM periods"
)


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's status periods with their validity intervals.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive and null for the current period.
    Timestamp ties are resolved by status precedence: closed, then enabled, then disabled.
    """
    return _read_status_periods(spark, data_dir).drop("next_status")


CONSUMER_ROW_HISTORY_SQL = with_shared_views(f"""
    SELECT * EXCLUDE (step), lead(updated_at) OVER (PARTITION BY id ORDER BY step) AS valid_to
    FROM {row_versions_sql("(FROM stored WHERE false)", "in_order")}
    QUALIFY valid_to IS DISTINCT FROM updated_at""")


def consumer_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each consumer row (SCD Type 2) for point-in-time joins.

    Events are merged one at a time into an empty table. A version is valid from ``updated_at``
    (inclusive) to ``valid_to`` (exclusive), which is null for the current version.
    """
    return rebuild.build_row_history(read_event_log(spark, data_dir))


EMAIL_HISTORY_SQL = with_shared_views(f"""
    WITH sightings AS (
        SELECT id, updated_at AS changed_at, max({normalize_email_sql("email")}) AS new_email
        FROM (SELECT id, updated_at, email FROM stored
              UNION ALL SELECT id, updated_at, email FROM attributed)
        GROUP BY id, updated_at HAVING new_email IS NOT NULL)
    SELECT id, changed_at, lag(new_email) OVER (PARTITION BY id ORDER BY changed_at) AS old_email,
        new_email
    FROM sightings QUALIFY old_email <> new_email""")


def email_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's email address changes, for keeping mailing lists in sync.

    Case and surrounding spaces are ignored. Reverting to an earlier address counts as a change.
    """
    return history.email_changes(
        read_consumers(spark, data_dir), read_event_log(spark, data_dir)
    )


STATUS_AS_OF_EVENT_SQL = with_shared_views("""
    SELECT e.id, reason, event_time, p.status AS status_then, valid_from AS status_since
    FROM (FROM attributed WHERE status IS NULL) e
    ASOF LEFT JOIN periods p ON e.id = p.id AND event_time >= valid_from""")


def status_as_of_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status as of each non-status event, to detect activity on inactive accounts.

    A status set at the same timestamp applies. Events before a consumer's first status get null.
    """
    events = read_event_log(spark, data_dir)
    return history.get_status_as_of_non_status_events(
        events, history.get_status_changes(events)
    )


DAILY_STATUS_COUNTS_SQL = with_shared_views(f"""
    WITH spans AS (
        SELECT status, valid_from::DATE AS entered, valid_to::DATE AS departed, count(*) AS n
        FROM periods GROUP BY ALL)
    SELECT day AS calendar_day, days.status,
        coalesce(sum(n) FILTER (entered = day), 0)::BIGINT AS entered_count,
        coalesce(sum(n) FILTER (departed = day), 0)::BIGINT AS left_count,
        coalesce(sum(n) FILTER (departed IS NULL OR departed > day), 0)::BIGINT AS consumer_count
    FROM {day_status_grid_sql("2020-01-01", "2024-12-31")} days
    LEFT JOIN spans ON spans.status = days.status AND entered <= day
    GROUP BY 1, 2""")


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enabled, disabled and closed consumers at the end of each day.

    Returns one row per day and status from 2020 through 2024, including entry and exit counts.
    """
    return history.count_daily_statuses(_changes(spark, data_dir), FIRST_DAY, LAST_DAY)


STATUS_TRANSITIONS_SQL = with_shared_views("""
    SELECT status AS from_status, next_status AS to_status, count(*) AS transition_count,
        count(DISTINCT id) AS consumer_count,
        count(*) / sum(count(*)) OVER (PARTITION BY status) AS share,
        median((epoch_us(valid_to) - epoch_us(valid_from)) / 1e6) AS median_seconds
    FROM periods WHERE valid_to IS NOT NULL GROUP BY status, next_status""")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transition counts and the time spent in the source status.

    Returns one row per status pair, with its share of all transitions from the source status and
    the exact median duration.
    """
    return history.summarize_transitions(_read_status_periods(spark, data_dir))


COHORT_RETENTION_SQL = with_shared_views("""
    WITH enabled AS (FROM periods WHERE status = 'enabled'),
    cohorts AS (
        SELECT id, date_trunc('month', min(valid_from))::DATE AS cohort_month
        FROM enabled GROUP BY id),
    months AS (
        SELECT *, unnest(range(date_diff('month', cohort_month, DATE '2025-01-01'))) AS age
        FROM cohorts WHERE cohort_month >= '2020-01-01')
    SELECT cohort_month, age::INT AS months_since, count(*) AS cohort_size,
        count(p.id) AS enabled_count, enabled_count / cohort_size AS retention
    FROM (SELECT *, cohort_month + to_months(age::INT + 1) AS month_end FROM months) m
    LEFT JOIN enabled p ON p.id = m.id AND valid_from < month_end
        AND coalesce(valid_to, 'infinity') >= month_end
    GROUP BY 1, 2""")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end retention for cohorts of consumers first enabled in the same month.

    Returns one row per cohort and month through December 2024. Consumers enabled at month end
    count as retained, including reactivated ones.
    """
    return history.compute_cohort_retention(
        _changes(spark, data_dir), FIRST_DAY, LAST_DAY.replace(day=1)
    )


TIME_TO_REACTIVATION_SQL = with_shared_views("""
    WITH spells AS (
        SELECT ((epoch_us(least(valid_to, TIMESTAMP '2025-01-01')) - epoch_us(valid_from))
                // 86400000000)::INT AS spell_days,
            next_status = 'enabled' AND valid_to < '2025-01-01' AS came_back
        FROM periods WHERE status = 'disabled' AND valid_from < '2025-01-01'),
    lengths AS (
        SELECT spell_days,
            (SELECT count(*) FROM spells other WHERE other.spell_days >= s.spell_days) AS at_risk,
            count(*) AS reactivated
        FROM spells s WHERE came_back GROUP BY spell_days)
    SELECT *, product(1 - reactivated / at_risk) OVER (ORDER BY spell_days) AS still_disabled
    FROM lengths""")


def time_to_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for disabled consumers' time to reactivation.

    ``still_disabled`` is the estimated share not yet reactivated after ``spell_days``. Use it to
    see when reactivations level off and a win-back campaign should start.
    """
    return history.compute_reactivation_curve(
        _read_status_periods(spark, data_dir), NOW
    )


STATUS_FLAPPING_SQL = with_shared_views("""
    SELECT id, max(flips) AS peak_flips,
        first(valid_from ORDER BY flips DESC, valid_from) AS peak_at, count(*) AS total_flips
    FROM (SELECT id, valid_from, count(*) OVER (PARTITION BY id ORDER BY epoch_us(valid_from)
              RANGE 86399999999 PRECEDING) AS flips
          FROM periods WHERE period_no > 1)
    GROUP BY id HAVING peak_flips >= 3""")


def status_flapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumers whose status changes at least three times within 24 hours.

    Their stored status is unreliable because it depends on exactly when the load ran.
    """
    return history.find_flapping_consumers(_changes(spark, data_dir))


AGENT_ACTIVITY_SQL = with_shared_views("""
    WITH totals AS (
        SELECT date_trunc('month', event_time)::DATE AS event_month, agent,
            count(DISTINCT id) AS consumer_count,
            count(DISTINCT id) FILTER (status = 'disabled') AS disabled_count,
            count(DISTINCT id) FILTER (status = 'closed') AS closed_count
        FROM attributed WHERE status IN ('disabled', 'closed') AND agent IS NOT NULL GROUP BY 1, 2)
    SELECT event_month,
        row_number() OVER (PARTITION BY event_month ORDER BY consumer_count DESC, agent)::INT
            AS agent_rank,
        * EXCLUDE (event_month)
    FROM totals QUALIFY agent_rank <= 10""")


def agent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten agents per month by number of consumers disabled or closed.

    Each consumer is counted once per agent and month. Ties are broken by agent name, ascending.
    """
    return activity.top_agents(read_event_log(spark, data_dir))


VERIFICATION_FUNNEL_SQL = with_shared_views(
    """
    WITH pending AS (
        SELECT id, min(event_time) AS started_at FROM attributed
        WHERE email_verification_status = 'pending' GROUP BY id),
    verified AS (
        SELECT id, min(event_time) AS verified_at FROM attributed JOIN pending USING (id)
        WHERE email_verification_status = 'verified' AND event_time > started_at GROUP BY id),
    enabled AS (
        SELECT DISTINCT id FROM attributed JOIN verified USING (id)
        WHERE status = 'enabled' AND event_time >= verified_at)
    SELECT date_trunc('month', started_at)::DATE AS start_month, count(*) AS pending_count,
        count(verified.id) AS verified_count, count(enabled.id) AS enabled_count,
        avg((epoch_us(verified_at) - epoch_us(started_at)) / 3.6e9) AS mean_hours
    FROM pending LEFT JOIN verified USING (id) LEFT JOIN enabled USING (id) GROUP BY 1"""
)


def verification_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the email verification funnel (pending, verified, enabled) by start month.

    Consumers enter the funnel at their first pending event and must complete the steps in order.
    """
    return activity.verification_steps(read_event_log(spark, data_dir))


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.get_status_changes(read_event_log(spark, data_dir))


def _read_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.build_status_periods(read_event_log(spark, data_dir))
