"""Tree models score each row's full grid at once and match pointwise predictions."""

import pytest

from gradecast.columns import MODEL_INPUTS
from gradecast.models import forest, sensitivity
from gradecast.models.boosting import fit_boosted_trees
from gradecast.models.model import GradeModel
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    ("fit", "joined"),
    [(fit_boosted_trees, False), (forest.fit_forest, False), (forest.fit_forest, True)],
    ids=["boosted", "broadcast forest", "joined forest"],
)
def test_surface_is_computed_without_pointwise_predict(
    training, monkeypatch, fit, joined
):
    model = GradeModel("trees", training.scaling, fit(training, trees=4))
    sample_df = training.rows.filter("shuffle_rank <= 6").select(
        "shuffle_rank", *MODEL_INPUTS
    )
    # Use a descending axis whose half-day values fall exactly on the split thresholds.
    days_axis = sensitivity.Axis("active_days", 21, 1, steps=41)
    with monkeypatch.context() as patch:
        patch.delattr(type(model.predictor), "predict")
        if joined:
            patch.setattr(forest, "BROADCAST_NODES", 0)
            patch.setattr(forest, "BLOCK_CELLS", 3_000)
        surface_df = sensitivity.predict_surface(sample_df, model, x=days_axis)
    assert surface_df.select("shuffle_rank", "i", "j").distinct().count() == 6 * 30 * 41
    assert_same_rows(
        surface_df,
        model.predict(surface_df.drop("prediction")).select(*surface_df.columns),
    )
