import pytest
from pyspark.sql import functions as F

from sparkwell.context import RunContext
from sparkwell.plans import expected_sql
from sparkwell.plans.hospital import gold, run

from .compare import duck


@pytest.fixture(scope="module")
def lake(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    audit = run.daily_run(spark, sf001, root, RunContext())
    return root, audit


def test_audit_rows_of_the_run(spark, sf001, lake):
    root, audit = lake
    rows = {(r.source_name, r.layer): r for r in audit.collect()}
    assert len(rows) == 11 and len({r.batch_id for r in rows.values()}) == 1
    con = duck(sf001)
    for feed in ("patient_master", "appointments", "billing_claims", "lab_results", "medications"):
        n = con.sql(f"SELECT count(*) FROM {feed}").fetchall()[0][0]
        b, s = rows[(feed, "bronze")], rows[(feed, "silver")]
        assert b.rows_read == n == b.rows_written and b.status == "SUCCESS"
        assert s.rows_read == n
        silver_rows = spark.read.parquet(f"{root}/silver/{feed}")
        assert s.rows_written == silver_rows.count()
        assert s.rows_rejected == silver_rows.where(~F.col("_dq_passed")).count()
        if feed != "patient_master":
            assert s.rows_written == n
    g = rows[("gold_kpis", "gold")]
    assert g.rows_written == 8 and g.rows_read == sum(
        rows[(f, "silver")].rows_written for f in ("appointments", "billing_claims", "medications"))


def test_bronze_numbering_hash_and_duplicates(spark, sf001, lake):
    root, _ = lake
    b = spark.read.parquet(f"{root}/bronze/billing_claims")
    n = b.count()
    nums = b.agg(F.min("_raw_row_number"), F.max("_raw_row_number"), F.count_distinct("_raw_row_number")).collect()[0]
    assert tuple(nums) == (1, n, n)
    con = duck(sf001)
    dups = con.sql("SELECT count(*) FROM (SELECT *, count(*) OVER (PARTITION BY claim_id) AS c FROM billing_claims) "
                   "WHERE c > 1").fetchall()[0][0]
    assert b.where("_is_duplicate").count() == dups
    assert len(b.columns) == 12 + 10


def test_silver_patients_rules(spark, sf001, lake):
    p = spark.read.parquet(f"{lake[0]}/silver/patient_master")
    assert {"ssn", "dob", "phone"}.isdisjoint(p.columns)
    assert p.where(F.col("_dq_failure_reason").startswith(",")).count() == 0
    warned = p.where(F.col("_dq_failure_reason") == "invalid_insurance_provider")
    assert warned.count() > 0 and warned.where(~F.col("_dq_passed")).count() == 0
    full = p.where(F.col("_dq_passed")).agg(F.min("_dq_score")).collect()[0][0]
    assert full == 1.0
