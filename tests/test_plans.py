"""Physical plans of the built-in jobs: no Python evaluation, and no raw input in one partition."""

from __future__ import annotations

import importlib

import pytest

MODULES = ("sensor_jobs", "click_jobs", "card_jobs", "topic_jobs", "score_jobs", "number_jobs",
           "text_jobs")
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "TransformWithStateInPandas", "MapInArrow")


def _jobs():
    for m in MODULES:
        mod = importlib.import_module(f"tidemark.plans.{m}")
        for name in dir(mod):
            fn = getattr(mod, name)
            if (not name.startswith("_") and callable(fn) and getattr(fn, "__module__", "") ==
                    mod.__name__ and fn.__code__.co_varnames[:2] == ("spark", "base")):
                yield name, fn


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", sorted(_jobs()), ids=lambda v: v if isinstance(v, str) else "")
def test_built_in_plans(spark, data_root, name, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), name
    lines = [line.strip(" :+-") for line in plan.splitlines()]
    for i, line in enumerate(lines):
        if line.startswith("Exchange SinglePartition"):
            child = lines[i + 1]
            assert "Aggregate" in child or "Window" in child or "Sort" in child, (name, child)
            below = "\n".join(lines[i + 1:i + 4])
            assert "Aggregate" in below, (name, below)
