import pytest

from sparkwell.plans import audit, expected_sql

from .compare import assert_matches

REPORTS = ["audit_run_summary", "audit_failures", "audit_sla_by_layer", "audit_dq_trend", "table_history",
           "audit_sla_check"]


@pytest.mark.parametrize("name", REPORTS)
def test_audit_report_matches_expected_sql(spark, sf001, name):
    assert_matches(getattr(audit, f"{name}_job")(spark, sf001), expected_sql(name), sf001)


@pytest.mark.parametrize("name", REPORTS)
def test_audit_report_on_odd_rows(spark, odd_dir, name):
    assert_matches(getattr(audit, f"{name}_job")(spark, odd_dir), expected_sql(name), odd_dir)
