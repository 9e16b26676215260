"""Queries on the activity log: events, time on the platform and learner features."""

from pyspark.sql import DataFrame, SparkSession

from gradecast.columns import FEATURES, MODEL_INPUTS
from gradecast.functions.labels import PLATFORM_LABELS
from gradecast.operators import engagement, events, features, gaps, sessions
from gradecast.operators.weekly import WeeklyHistory
from gradecast.plans.common import activity_log
from gradecast.sources.tables import read_table

IS_ACTIVE = f"event_name IN {tuple(PLATFORM_LABELS.active.values())}"
IS_PASSIVE = f"event_name IN {PLATFORM_LABELS.passive}"
LABEL_COUNT_EXPRS = ", ".join(
    f"count(*) FILTER (event_name = '{label}') AS {name}"
    for name, label in PLATFORM_LABELS.active.items()
)

CLASSIFY_EVENTS_SQL = f"""
SELECT *, event_time::DATE AS event_day, hour(event_time)::INT AS event_hour,
       coalesce({IS_ACTIVE}, false)::INT AS is_active,
       coalesce({IS_PASSIVE}, false)::INT AS is_passive
FROM activity_log
"""


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with its date, hour and active and passive flags."""
    return events.classify(activity_log(spark, data_dir))


ASSIGNMENT_SUBMISSIONS_SQL = """
SELECT * FROM activity_log WHERE event_name = 'Travail de devoir remis'
"""


def assignment_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to assignment submission events."""
    label = PLATFORM_LABELS.active["assignments_submitted"]
    return events.filter_by_label(activity_log(spark, data_dir), label)


ACTIVE_EVENT_COUNTS_SQL = f"""
SELECT learner_id, {LABEL_COUNT_EXPRS} FROM activity_log WHERE learner_id IS NOT NULL GROUP BY learner_id
"""


def active_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per learner for each of the five active event types."""
    return events.count_active_labels(activity_log(spark, data_dir))


LEARNERS_BY_ACTIVITY_SQL = """
SELECT learner_id, count(*) AS action_count, rank() OVER (ORDER BY count(*) DESC) AS activity_rank
FROM activity_log WHERE learner_id IS NOT NULL
GROUP BY learner_id ORDER BY action_count DESC, learner_id
"""


def learners_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all learners by event count in descending order."""
    return events.rank_by_activity(activity_log(spark, data_dir))


_LOG_WITH_GAPS_SQL = """
SELECT *, event_time::DATE AS event_day,
       epoch_us(event_time) - lag(epoch_us(event_time)) OVER same_day AS micros,
       floor(micros / 1e6)::BIGINT AS step,
       coalesce((step % 86400 + 86400) % 86400, 0) AS gap_seconds
FROM activity_log WHERE learner_id IS NOT NULL AND event_time IS NOT NULL
WINDOW same_day AS (PARTITION BY learner_id, event_time::DATE ORDER BY seq)
"""
DAILY_GAPS_SQL = (
    f"SELECT seq, learner_id, event_day, gap_seconds FROM ({_LOG_WITH_GAPS_SQL})"
)


def daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap in whole seconds since the learner's previous log row on the same day."""
    gaps_df = gaps.daily_gaps(activity_log(spark, data_dir))
    return gaps_df.select("seq", "learner_id", "event_day", "gap_seconds")


DAILY_TIME_SQL = f"""
SELECT learner_id, event_day, sum(if(gap_seconds < 300, gap_seconds, 0))::BIGINT AS day_seconds
FROM ({DAILY_GAPS_SQL}) GROUP BY learner_id, event_day
"""


def daily_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum time spent per learner and day in log order, excluding gaps of five minutes or more."""
    return gaps.daily_time(activity_log(spark, data_dir))


DAILY_TIME_BY_CLOCK_SQL = """
SELECT learner_id, event_day, sum(if(gap < 300, gap, 0))::BIGINT AS day_seconds
FROM (
    SELECT learner_id, event_time::DATE AS event_day,
           (epoch_us(event_time) - lag(epoch_us(event_time)) OVER same_day) // 1000000 AS gap
    FROM activity_log WHERE learner_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW same_day AS (PARTITION BY learner_id, event_time::DATE ORDER BY event_time)
) GROUP BY learner_id, event_day
"""


def daily_time_by_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum time spent per learner and day by event time, to handle late or out-of-order rows."""
    return gaps.daily_time(activity_log(spark, data_dir), gaps.CLOCK_ORDER)


EVENT_GAPS_SQL = """
SELECT seq, learner_id, event_time,
       (epoch_us(event_time) - lag(epoch_us(event_time)) OVER history) / 1e6 AS gap_seconds
FROM activity_log WHERE learner_id IS NOT NULL AND event_time IS NOT NULL
WINDOW history AS (PARTITION BY learner_id ORDER BY event_time, seq)
QUALIFY gap_seconds IS NOT NULL
"""


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact gap between each learner's consecutive events, across day boundaries."""
    gaps_df = gaps.event_gaps(activity_log(spark, data_dir))
    return gaps_df.select("seq", "learner_id", "event_time", "gap_seconds")


MEAN_GAP_SQL = f"""
SELECT log.learner_id, count(log.event_time) AS timed_actions, avg(gap_seconds) AS mean_gap_seconds
FROM activity_log AS log LEFT JOIN ({EVENT_GAPS_SQL}) USING (seq)
WHERE log.learner_id IS NOT NULL GROUP BY log.learner_id
"""


def mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each learner's mean gap between events; null with fewer than two timestamps."""
    return gaps.compute_mean_gaps(activity_log(spark, data_dir))


LEARNER_FEATURES_SQL = f"""
SELECT learner_id, {", ".join(FEATURES)}
FROM (
    SELECT learner_id, count(*) AS action_count, count(DISTINCT event_name) AS distinct_events,
           sum(hour(event_time)) / count(event_time) AS mean_hour, {LABEL_COUNT_EXPRS},
           count(*) FILTER ({IS_ACTIVE}) AS active_interactions,
           count(*) FILTER ({IS_PASSIVE}) AS passive_interactions,
           active_interactions / action_count AS active_ratio,
           passive_interactions / action_count AS passive_ratio,
           (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6
               / greatest(count(event_time) - 1, 1) AS mean_gap_seconds
    FROM activity_log GROUP BY learner_id
) JOIN (
    SELECT learner_id, count(*) AS active_days, sum(day_seconds)::BIGINT AS total_seconds,
           ln(1 + total_seconds) AS log_total_seconds
    FROM ({DAILY_TIME_SQL}) GROUP BY learner_id
) USING (learner_id)
"""


def learner_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 16 behavioural features for every learner with a timestamped event."""
    return features.learner_features(activity_log(spark, data_dir))


LEARNER_FEATURES_BY_CLOCK_SQL = f"""
SELECT * EXCLUDE (seconds) REPLACE (seconds AS total_seconds, ln(1 + seconds) AS log_total_seconds)
FROM ({LEARNER_FEATURES_SQL}) JOIN (
    SELECT learner_id, sum(day_seconds)::BIGINT AS seconds
    FROM ({DAILY_TIME_BY_CLOCK_SQL}) GROUP BY learner_id
) USING (learner_id)
"""


def learner_features_by_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 16 features in event-time order, for logs that arrive out of order."""
    return features.learner_features(activity_log(spark, data_dir), gaps.CLOCK_ORDER)


STUDY_SESSIONS_SQL = f"""
SELECT learner_id, min(event_time) AS session_start, max(event_time) AS session_end,
       (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS duration_seconds,
       count(*) AS action_count, count(*) FILTER ({IS_ACTIVE}) AS active_interactions
FROM (
    SELECT log.*, count(*) FILTER (gap_seconds >= 300) OVER history AS pauses
    FROM activity_log AS log LEFT JOIN ({EVENT_GAPS_SQL}) USING (seq)
    WHERE log.learner_id IS NOT NULL AND log.event_time IS NOT NULL
    WINDOW history AS (PARTITION BY log.learner_id ORDER BY log.event_time, seq)
) GROUP BY learner_id, pauses
"""


def study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each learner's events into sessions at every gap of five minutes or more."""
    return sessions.study_sessions(activity_log(spark, data_dir))


TIME_BY_RESOURCE_SQL = f"""
SELECT component, context, count(*) AS action_count, count(DISTINCT learner_id) AS learner_count,
       sum(if(next_gap < 300, next_gap, 0))::BIGINT AS dwell_seconds
FROM (
    SELECT *, lead(gap_seconds) OVER (PARTITION BY learner_id, event_day ORDER BY seq) AS next_gap
    FROM ({_LOG_WITH_GAPS_SQL})
) GROUP BY component, context
"""


def time_by_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time, event count and distinct learners per course resource."""
    return engagement.time_by_resource(activity_log(spark, data_dir))


COURSE_WEEKLY_ACTIVITY_SQL = f"""
SELECT course_id, date_trunc('week', event_day)::DATE AS week_start, enrolled_learners,
       count(DISTINCT learner_id) AS active_learners, count(*) AS action_count,
       count(*) FILTER ({IS_ACTIVE}) AS active_interactions,
       count(*) FILTER ({IS_PASSIVE}) AS passive_interactions,
       sum(if(gap_seconds < 300, gap_seconds, 0))::BIGINT AS total_seconds
FROM ({_LOG_WITH_GAPS_SQL})
JOIN (SELECT *, count(*) OVER (PARTITION BY course_id) AS enrolled_learners FROM course_roster)
USING (learner_id)
GROUP BY course_id, week_start, enrolled_learners
"""


def course_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active learners, event counts and time spent per course and week."""
    roster = read_table(spark, data_dir, "course_roster")
    return engagement.compute_weekly_engagement(activity_log(spark, data_dir), roster)


WEEKLY_LEARNER_INPUTS_SQL = f"""
SELECT learner_id, week_start, {", ".join(MODEL_INPUTS)}
FROM (
    SELECT learner_id, week_start, count(DISTINCT event_time::DATE) AS active_days,
           count(*) FILTER ({IS_ACTIVE}) AS active_interactions, {LABEL_COUNT_EXPRS}
    FROM activity_log
    JOIN (SELECT DISTINCT date_trunc('week', event_day)::DATE AS week_start FROM ({DAILY_GAPS_SQL}))
    ON event_time::DATE < week_start + 7
    WHERE learner_id IS NOT NULL GROUP BY learner_id, week_start
)
"""


def weekly_learner_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's six model inputs as of the end of each week."""
    return WeeklyHistory.of(activity_log(spark, data_dir)).inputs()
