"""Each job over the sf0.01 tables equals its DuckDB statement."""

import pytest

from helpers import assert_same, duck
from unfurl.plans import conversation_load as cl, conversations as cv, dependency_risks as dr, fact_reports as fr
from unfurl.plans import sbom, sbom_reports as sr, snapshots as sn, staff as st, warehouse as wh

CASES = [
    (sbom.sbom_dependencies_from_tables, sbom.SBOM_DEPENDENCIES_SQL),
    (sbom.sbom_dependencies_merged_from_tables, sbom.MERGED_DEPENDENCIES_SQL),
    (sbom.count_dependency_rows, sbom.COUNT_DEPENDENCY_ROWS_SQL),
    (sbom.conform_columns_from_tables, sbom.CONFORMED_PACKAGES_SQL),
    (sbom.explode_records_from_tables, sbom.PACKAGE_ROWS_SQL),
    (sbom.drop_self_references_from_tables, sbom.REAL_DEPENDENCIES_SQL),
    (sbom.project_columns_from_tables, sbom.WAREHOUSE_DOCUMENT_COLUMNS_SQL),
    (sbom.drop_columns_from_tables, sbom.DOCUMENTS_WITHOUT_PACKAGES_SQL),
    (sbom.stamp_period_from_tables, sbom.DOCUMENT_PERIODS_SQL),
    (sbom.sample_rows_from_tables, sbom.HASH_SAMPLE_SQL),
    (sbom.distinct_licenses_from_tables, sbom.DISTINCT_LICENSES_SQL),
    (sbom.split_token_from_tables, sbom.PACKAGE_NAME_TOKENS_SQL),
    (sn.explode_maps_from_tables, sn.TAG_ENTRIES_SQL),
    (sn.flatten_snapshots_from_tables, sn.FLAT_SNAPSHOTS_SQL),
    (sn.host_cost_daily_from_tables, sn.HOST_COST_DAILY_SQL),
    (wh.max_keys_from_tables, wh.MAX_KEYS_SQL),
    (wh.library_fingerprints_from_tables, wh.LIBRARY_FINGERPRINTS_SQL),
    (wh.new_dependency_rows_from_tables, wh.NEW_DEPENDENCY_ROWS_SQL),
    (wh.dependencies_with_library_from_tables, wh.DEPENDENCIES_WITH_LIBRARY_SQL),
    (wh.dense_library_keys_from_tables, wh.DENSE_LIBRARY_KEYS_SQL),
    (wh.orphan_staff_from_tables, wh.ORPHAN_STAFF_SQL),
    (wh.library_usage_from_tables, wh.LIBRARY_USAGE_ORACLE_SQL),
    (cv.dedupe_events_from_tables, cv.DEDUPE_EVENTS_SQL),
    (cv.session_rows_from_tables, cv.SESSION_ROWS_SQL),
    (cv.metric_rows_from_tables, cv.METRIC_ROWS_SQL),
    (cv.conversation_durations_from_tables, cv.DURATIONS_SQL),
    (cl.peak_open_conversations_from_tables, cl.PEAK_OPEN_CONVERSATIONS_SQL),
    (cv.agent_talk_time_from_tables, cv.AGENT_TALK_TIME_SQL),
    (cv.call_quality_daily_from_tables, cv.CALL_QUALITY_DAILY_SQL),
    (cv.conference_start_kinds_from_tables, cv.CONFERENCE_START_KINDS_SQL),
    (cv.conference_start_looks_from_tables, cv.CONFERENCE_START_LOOKS_SQL),
    (cv.payload_validity_from_tables, cv.PAYLOAD_VALIDITY_SQL),
    (cv.decoded_flows_from_tables, cv.DECODED_FLOWS_SQL),
    (cv.topic_lines_from_tables, cv.TOPIC_LINES_SQL),
    (sr.license_compliance_from_tables, sr.LICENSE_COMPLIANCE_SQL),
    (sr.library_version_spread_from_tables, sr.VERSION_SPREAD_SQL),
    (sr.top_packages_from_tables, sr.TOP_PACKAGES_SQL),
    (sr.latest_documents_from_tables, sr.LATEST_DOCUMENTS_SQL),
    (sr.current_dependencies_from_tables, sr.CURRENT_DEPENDENCIES_SQL),
    (sr.dependency_changes_from_tables, sr.DEPENDENCY_CHANGES_SQL),
    (sr.late_files_from_tables, sr.LATE_FILES_SQL),
    (sr.duplicate_files_from_tables, sr.DUPLICATE_FILES_SQL),
    (sr.landing_tree_from_tables, sr.LANDING_TREE_SQL),
    (sr.month_folder_files_from_tables, sr.MONTH_FOLDER_FILES_SQL),
    (sr.package_tuples_from_tables, sr.PACKAGE_TUPLES_SQL),
    (sr.heavy_packages_from_tables, sr.HEAVY_PACKAGES_SQL),
    (sr.license_spellings_from_tables, sr.LICENSE_SPELLINGS_SQL),
    (sr.stale_repositories_from_tables, sr.STALE_REPOSITORIES_SQL),
    (cv.segment_rows_from_tables, cv.SEGMENT_ROWS_SQL),
    (sr.dependency_timeline_from_tables, sr.DEPENDENCY_TIMELINE_SQL),
    (dr.outdated_dependencies_from_tables, dr.OUTDATED_DEPENDENCIES_SQL),
    (fr.dependency_history_from_tables, fr.DEPENDENCY_HISTORY_SQL),
    (fr.open_source_usage_from_tables, fr.OPEN_SOURCE_USAGE_SQL),
    (st.department_headcount_from_tables, st.DEPARTMENT_HEADCOUNT_SQL),
    (st.reporting_chain_from_tables, st.REPORTING_CHAIN_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


@pytest.fixture(scope="module")
def odd_root(data_root):
    import os
    root = os.path.join(data_root, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables next to the scale folders")
    return root


@pytest.fixture(scope="module")
def odd_con(odd_root):
    return duck(odd_root)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement_on_odd_rows(spark, odd_root, odd_con, job, sql):
    assert_same(job(spark, odd_root), odd_con, sql)
