"""Feature importance and selection. Dropping a feature removes its row and column of the moments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gradecast.models.least_squares import r_squared, ridge
from gradecast.models.training import TrainingSet
from gradecast.models.tuning import best_index, mean_score
from gradecast.operators.frames import create_summary_df

# Scores within this tolerance count as a tie.
_TIE_TOLERANCE = 1e-9


def input_importance(training: TrainingSet, alpha: float = 1.0) -> DataFrame:
    """Return drop-column importance: ridge test R-squared without each feature, and its decrease."""
    baseline_score = _score_feature_subset(training, training.inputs, None, alpha)
    rows = []
    for name in training.inputs:
        score = _score_feature_subset(
            training, [other for other in training.inputs if other != name], None, alpha
        )
        rows.append((name, score, baseline_score - score))
    schema = "input_name string, r2_test double, r2_loss double"
    return create_summary_df(training.rows.sparkSession, rows, schema)


def forward_selection(
    training: TrainingSet, num_steps: int = 6, alpha: float = 1.0
) -> DataFrame:
    """Greedily add the feature with the best cross-validated ridge score at each step.

    Ties are broken alphabetically. There is no early stopping, even if the score decreases.
    """
    selected, rows = [], []
    for step in range(1, num_steps + 1):
        candidates = sorted(set(training.inputs) - set(selected))
        scores = [
            mean_score(
                [
                    _score_feature_subset(training, [*selected, name], fold, alpha)
                    for fold in training.folds
                ]
            )
            for name in candidates
        ]
        best_idx = best_index(scores, _TIE_TOLERANCE)
        selected.append(candidates[best_idx])
        rows.append((step, candidates[best_idx], scores[best_idx]))
    schema = "step_no int, feature string, mean_r2 double"
    return create_summary_df(training.rows.sparkSession, rows, schema)


def _score_feature_subset(
    training: TrainingSet, features: Sequence[str], fold: int | None, alpha: float
) -> float:
    """Return ridge R-squared for `features` on a held-out fold, or the test set if `fold` is None."""
    column_indices = [*map(training.inputs.index, features), -1]
    held_out = training.test if fold is None else training.folds[fold]
    coefficients = ridge(training.train(fold).select(column_indices), alpha)
    return float(r_squared(held_out.select(column_indices), coefficients))
