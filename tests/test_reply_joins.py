"""External model replies scale with the number of users, so they must never be broadcast."""

from cartloom import tables
from cartloom.plans import direct, modelling
from cartloom.queries import predictions
from cartloom.sources.inputs import read_input, read_landed
from tests.helpers import get_final_plan


def test_saving_replies_avoids_broadcast(spark, warehouse, odd_folder, monkeypatch):
    warehouse.replace(
        tables.USER_FEATURES, direct.features(read_landed(spark, str(odd_folder)))
    )
    plans = []
    monkeypatch.setattr(
        warehouse, "replace", lambda _, df: plans.append(get_final_plan(df))
    )
    modelling.save_replies_as_predictions(
        warehouse, read_input(spark, str(odd_folder), "model_replies")
    )
    assert "Broadcast" not in plans[0]


def test_model_version_comparison_uses_sort_merge_join(spark, odd_folder):
    plan = get_final_plan(predictions.prediction_global_metrics(spark, str(odd_folder)))
    assert "SortMergeJoin [~user_id" in plan
