"""Steps over large tables get more tasks as the tables grow; reports run a few rules at a time."""

from __future__ import annotations

import pytest

from helpers import catalog
from shelfmark.plans import  report


def test_findings_are_written_a_few_rules_at_a_time(spark, monkeypatch, scratch):
    jobs, findings = [], report.rule_findings
    monkeypatch.setattr(report, "RULES_AT_ONCE", 2)
    monkeypatch.setattr(report, "rule_findings", lambda cat, rules: jobs.append(rules) or findings(cat, rules))
    cat = catalog(spark, entries=[{"id": i, "title": "Game"} for i in range(5)])
    names = ["entries_without_release", "missing_issue", "reciprocal_relations"]
    report.write_findings(cat, f"{scratch}/findings", names)
    assert sorted(map(len, jobs)) == [1, 2] and sorted(sum(jobs, [])) == sorted(names)
    written = spark.read.parquet(f"{scratch}/findings")
    assert sorted(written.collect()) == sorted(findings(cat, names).collect()) and written.count() == 5
