"""Domain jobs.  Each public job takes ``(spark, data_dir)`` plus keyword
options and returns a DataFrame; jobs that write also take an output folder."""

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    """DuckDB SQL, stored as ``<name>.sql`` beside the module of job ``name``
    (``plans``, ``plans/hospital`` or ``sources``), stating what the job
    returns over the raw tables registered as views under their own names."""
    for folder in (_HERE, _HERE / "hospital", _HERE.parent / "sources"):
        path = folder / f"{name}.sql"
        if path.exists():
            return _with_parts(name, path.read_text())
    raise FileNotFoundError(name)


# Queries whose SQL reads common table expressions kept in another file.
_PARTS = {"hospital_daily_run": "silver_counts", "quarantine_split": "silver_counts",
          "scd2_current": "scd2_history", "scd2_as_of": "scd2_history",
          "sales_with_customer_history": "scd2_history"}


def _with_parts(name: str, body: str) -> str:
    part = _PARTS.get(name)
    if part is None:
        return body
    return expected_sql(part) + "\n" + body
