"""Fixtures for the corpus operators."""

import re

import pytest

from tests.support import get_executed_plan


@pytest.fixture
def runs_python(spark, monkeypatch):
    """Return a predicate that detects Python operators or cross joins in the result's or any checkpoint's plan."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint_plan(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df, *args)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint_plan)
    pattern = re.compile("Python|Pandas|Arrow|Cartesian|NestedLoop")
    return lambda result: any(map(pattern.search, [get_executed_plan(result), *plans]))
