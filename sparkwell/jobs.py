"""Catalogue of the jobs that run over a folder of raw tables.

Every entry takes ``(spark, data_dir)`` and returns a DataFrame; jobs that
write their own tables put them under the session's shared checkpoint folder
unless given an output folder in Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import audit, column_types, commerce, dimension, shop, shop_run, store
from .plans.hospital import care, reports, run
from .sources import files

Job = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Job]:
    jobs: dict[str, Job] = {
        "clean_star": shop.clean_star_report,
        "check_orphans": shop.check_orphans,
        "check_constraints": shop.check_constraints,
        "order_status_counts": shop.order_status_counts,
        "price_tiers": shop.price_tiers,
        "completed_orders_etl": shop.completed_orders_etl,
        "export_complete_rows": shop.export_complete_rows,
        "commerce_report": commerce.commerce_report_job,
        "shop_daily_run": shop_run.shop_daily_run,
        "sql_report": shop_run.sql_report,
        "normalize_star": store.normalize_star_report,
        "clean_customer_dimension": dimension.clean_customer_dimension,
        "dimension_load_report": dimension.dimension_load_report,
        "apply_customer_batches": dimension.apply_customer_batches,
        "file_inventory": files.file_inventory_job,
        "copy_dataset": files.copy_dataset_job,
        "bronze_ingest": run.bronze_ingest_job,
        "hospital_daily_run": run.hospital_daily_run,
        "quarantine_split": run.quarantine_split_job,
        "gold_kpi_summary": run.gold_kpi_summary_job,
        "no_show_by_department": run.no_show_by_department_job,
        "stay_by_department": run.stay_by_department_job,
    }
    for module in (column_types, commerce, shop, store, dimension, audit, reports, care, run):
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_") and name[:-4] not in jobs:
                jobs[name[:-4]] = getattr(module, name)
    return dict(sorted(jobs.items()))
