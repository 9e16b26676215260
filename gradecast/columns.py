"""Column names shared across modules."""

LOG_COLUMNS = ("seq", "event_time", "learner_id", "context", "component", "event_name")

# Per-learner behavioural features, in feature table column order.
FEATURES = (
    "action_count",
    "total_seconds",
    "log_total_seconds",
    "active_days",
    "distinct_events",
    "mean_hour",
    "active_interactions",
    "passive_interactions",
    "active_ratio",
    "passive_ratio",
    "assignments_submitted",
    "questionnaires_submitted",
    "files_uploaded",
    "discussions_viewed",
    "assignments_created",
    "mean_gap_seconds",
)

# The features the models use to predict a grade.
MODEL_INPUTS = (
    "active_days",
    "active_interactions",
    "assignments_submitted",
    "questionnaires_submitted",
    "files_uploaded",
    "assignments_created",
)
