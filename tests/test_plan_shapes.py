"""Every named job plans without Cartesian products or Python UDFs.

Nested-loop joins appear only where one side has a stated size bound: the
distinct stem lengths of the qualifier rules.
"""

from __future__ import annotations

import inspect

import pytest

from shelfmark import jobs

# Jobs that write before returning; the rules of the health report are checked one by one.
WRITING = {"rebuild_search_tables", "validate_file_listing", "import_file_listing",
           "latest_file_scan", "health_report", "retract_reviews"}
NESTED_LOOP_ALLOWED = {"needless_label_qualifiers", "needless_title_qualifiers"}


def _names():
    return sorted(name for name, fn in vars(jobs).items()
                  if callable(fn) and not name.startswith("_") and name not in WRITING
                  and getattr(fn, "__module__", "") == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "location"])


@pytest.mark.parametrize("name", _names())
def test_plan_shape(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in NESTED_LOOP_ALLOWED:
        assert "BroadcastNestedLoopJoin" not in plan
