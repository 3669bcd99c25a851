"""Physical plans of the main jobs: shuffles, pruned reads and no Python evaluation."""

import re

import pytest

from unfurl.plans import conversations, sbom, sbom_reports, snapshots


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _keyed_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning)", plan))


@pytest.mark.parametrize("job,shuffles", [
    (sbom.sbom_dependencies_from_tables, 0),
    (snapshots.flatten_snapshots_from_tables, 0),
    (sbom.sbom_dependencies_merged_from_tables, 1),
    (sbom_reports.latest_documents_from_tables, 1),
    (conversations.dedupe_events_from_tables, 1),
    (conversations.metric_rows_from_tables, 1),
    (sbom_reports.license_compliance_from_tables, 2),
])
def test_shuffle_count(spark, sf001, job, shuffles):
    plan = _plan(job(spark, sf001))
    assert _keyed_shuffles(plan) == shuffles, plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_document_reads_are_pruned(spark, sf001):
    plan = _plan(sbom_reports.license_compliance_from_tables(spark, sf001))
    read = re.search(r"ReadSchema: (\S+)", plan).group(1)
    assert "versionInfo" not in read and "supplier" not in read and "document_namespace" not in read


def test_month_filters_reach_the_scan(spark, sf001):
    plan = _plan(sbom_reports.dependency_changes_from_tables(spark, sf001))
    assert "PushedFilters: [IsNotNull(name), Or(And(GreaterThanOrEqual(created_at" in plan
