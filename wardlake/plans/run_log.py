"""Run curation and log run metrics in the format used by the cost and runtime reports."""

import logging
import math
from collections.abc import Iterable
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlake.functions.privacy import describe_error, require_strong_salt
from wardlake.functions.times import date_to_partition, utc_now
from wardlake.operators.costs import DEFAULT_CAPACITY, RUN_FAILED, RUN_SUCCEEDED
from wardlake.plans import curation
from wardlake.schemas import JOB_RUN_SCHEMA
from wardlake.sources.layout import Stores
from wardlake.sources.store import create_literal_df

log = logging.getLogger(__name__)


def curate_days(
    stores: Stores, days: Iterable[date], salt: str, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Curate each day in a separate run, append one row per run to ``job_runs``, and return those rows.

    A failed run is logged with its error and does not stop the remaining days. ``capacity`` is the number of
    processing units billed per run.
    """
    require_strong_salt(salt)
    run_ids = [_curate_and_log(stores, day, salt, capacity) for day in days]
    return (
        stores.job_runs.read()
        .filter(col("job_run_id").isin(run_ids))
        .select(*JOB_RUN_SCHEMA.names)
    )


def _curate_and_log(stores: Stores, day: date, salt: str, capacity: int) -> str:
    run = {
        "job_run_id": uuid4().hex,
        "run_date": day.isoformat(),
        "allocated_capacity": capacity,
    }
    with stores.curating():
        started_on = utc_now()
        try:
            run["rows_before"] = _warehouse_row_count(stores)
            curation.curate_landed(
                stores,
                stores.raw.file_stats([date_to_partition(day)]),
                salt,
                started_on,
            )
            run |= {
                "rows_after": _warehouse_row_count(stores),
                "job_run_state": RUN_SUCCEEDED,
            }
        except Exception as error:
            run |= {"job_run_state": RUN_FAILED, "error_message": describe_error(error)}
            log.error("Curating %s failed: %s", day, run["error_message"])
        completed_on = utc_now()
        run |= {
            "started_on": started_on.isoformat(),
            "completed_on": completed_on.isoformat(),
            "execution_time": math.ceil((completed_on - started_on).total_seconds()),
            "run_month": f"{started_on:%Y-%m}",
        }
        table = stores.job_runs
        table.append(
            create_literal_df(
                stores.spark,
                [[run.get(name) for name in table.schema.names]],
                table.schema,
            )
        )
    return run["job_run_id"]


def _warehouse_row_count(stores: Stores) -> int:
    """Return the warehouse row count. Only the file footers are read."""
    with stores.writing():
        stores.warehouse.recover()
        return stores.warehouse.read().count()
