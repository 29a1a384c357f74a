"""Tests for column pruning on the tables that models scan repeatedly."""

from __future__ import annotations

from ratelens.models import comparison
from ratelens.queries import inputs
from tests.support import get_physical_plan


def test_training_scan_prunes_columns(spark, small_dir):
    plan = get_physical_plan(
        inputs.load_filing_design(spark, small_dir).split.train.select("state")
    )
    assert "ReadSchema: struct<filing_id:bigint,state:string>" in plan


def test_predictions_scan_prunes_columns_and_pushes_down_model_filter(spark, small_dir):
    result = comparison.compare_on_filings(inputs.features(spark, small_dir), rivals={})
    plan = get_physical_plan(
        result.predictions.filter("model = 'OLS'").select("y_pred")
    )
    assert "ReadSchema: struct<model:string,y_pred:double>" in plan
    assert "EqualTo(model,OLS)" in plan
