"""Batch plans stay in the JVM and never pair all rows: no Python evaluation, no cartesian product."""

import inspect
import os

import pytest

from keyflow.plans import alphabet, greetings, orders, results, words

MODULES = (orders, results, words, greetings, alphabet)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _queries():
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "log_dir"] and len(required) == 2:
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


@pytest.mark.parametrize("name,fn", list(_queries()), ids=lambda v: v if isinstance(v, str) else "")
def test_plan_has_no_python_or_cartesian_operator(spark, data_root, name, fn):
    df = fn(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan], name
