"""Constants that users rely on, duplicated here so that tests catch changes in the library."""

INPUTS = (
    "active_days",
    "active_interactions",
    "assignments_submitted",
    "questionnaires_submitted",
    "files_uploaded",
    "assignments_created",
)

# Hyperparameter search grids.
ALPHAS = (1e-8, 1e-4, 1e-3, 1e-2, 1, 5, 10, 20, 30, 50, 100, 200)
L1_RATIOS = (0.1, 0.3, 0.5, 0.7, 0.9)
SVR_PENALTIES = (0.1, 1, 10, 100)
SVR_EPSILONS = (0.01, 0.1, 1, 10)

# Field values in a CSV export that are parsed as null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")
