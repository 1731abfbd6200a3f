import pytest
from pyspark.sql import functions as F

from sparkwell.plans import expected_sql
from sparkwell.plans.hospital import reports

from .compare import assert_matches

REPORTS = ["patient_360", "readmissions_30d", "lab_flag_mismatch_by_test", "profile_nulls", "check_null_threshold"]


@pytest.mark.parametrize("name", REPORTS)
def test_hospital_report_matches_expected_sql(spark, sf001, name):
    assert_matches(getattr(reports, f"{name}_job")(spark, sf001), expected_sql(name), sf001)


@pytest.mark.parametrize("name", ["patient_360", "readmissions_30d"])
def test_hospital_report_on_odd_rows(spark, odd_dir, name):
    assert_matches(getattr(reports, f"{name}_job")(spark, odd_dir), expected_sql(name), odd_dir)


def test_approximate_distinct_patients_within_five_percent(spark, sf001):
    appts = spark.read.parquet(f"{sf001}/appointments.parquet")
    approx = reports.approx_distinct_patients(appts)
    exact = appts.groupBy("department").agg(F.count_distinct("patient_id").alias("exact"))
    rows = approx.join(exact, approx["department"].eqNullSafe(exact["department"])).collect()
    assert rows and all(abs(r.approx_patients - r.exact) <= 0.05 * r.exact for r in rows)


def test_approximate_quartiles_within_rank_error(spark, sf001):
    claims = spark.read.parquet(f"{sf001}/billing_claims.parquet")
    got = {r.department: r for r in reports.approx_charge_quartiles(claims).collect()}
    for dept, r in got.items():
        values = sorted(float(x[0]) for x in claims.where(F.col("department").eqNullSafe(F.lit(dept)))
                        .where(F.col("charge_amount").isNotNull()).select("charge_amount").collect())
        n = len(values)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = values[max(0, int((p - 0.01) * (n - 1)))]
            hi = values[min(n - 1, int((p + 0.01) * (n - 1)) + 1)]
            assert lo <= q <= hi
