"""Accuracy of logged forecasts per step on a few made-up rows."""

from shelfcast.operators import evaluation


def test_logged_forecasts_are_scored_per_model_and_step(spark):
    rows = [("a", 1, 10.0, 8.0), ("a", 1, 10.0, 13.0), ("a", 2, 4.0, 4.0), ("b", 1, 0.0, 5.0)]
    scored = spark.createDataFrame(rows, "model_name string, forecast_week int, actual double, predicted double")
    got = {tuple(r) for r in evaluation.log_accuracy_by_step(scored).collect()}
    assert got == {("a", 1, 2, 25.0), ("a", 2, 1, 0.0), ("b", 1, 1, None)}
