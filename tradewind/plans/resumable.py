"""A long-running backfill that can resume after being stopped or failing at any point."""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.facts import build_fact, matches_file_year
from tradewind.plans.trial import summarise_stored_years, create_scratch_warehouse
from tradewind.sources.tables import Tables
from tradewind.specs import TableSpec
from tradewind.storage.scratch import materialize, scratch_scope
from tradewind.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

BACKFILL_LOG = TableSpec(
    "backfill_log",
    {
        "backfill": "string",
        "year": "bigint",
        "run": "int",
        "rows_loaded": "bigint",
        "finished_at": "timestamp",
    },
)


def get_completed_years(warehouse: Warehouse, name: str) -> dict[int, int]:
    """Map each completed year of the named backfill to the number of the run that loaded it."""
    entries = warehouse.table(BACKFILL_LOG).read().filter(F.col("backfill") == name)
    return dict(entries.select("year", "run").collect())


@scratch_scope()
def resume_backfill(
    warehouse: Warehouse,
    flows: DataFrame,
    years: Iterable[int],
    name: str,
    should_stop: Callable[[int], bool] = lambda year: False,
) -> dict[int, int]:
    """Load the years that the backfill `name` has not completed, oldest first.

    Each year is aggregated into scratch space, swapped into the fact table, and only then logged.
    The swap is idempotent, so a failure loses at most that year's work and never duplicates data.
    `should_stop` is called before each swap so the caller can end a run without further writes,
    e.g. when a maintenance window has closed. Returns the same mapping as `get_completed_years`.
    """
    spec = warehouse.dataset.fact
    fact = build_fact(flows.filter(matches_file_year(spec)), spec)
    completed_years = get_completed_years(warehouse, name)
    run_number = max(completed_years.values(), default=0) + 1
    for year in sorted(set(years) - set(completed_years)):
        staged = materialize(fact.filter(F.col(spec.year.name) == year))
        if should_stop(year):
            log.info("backfill %s stopped during %d", name, year)
            break
        rows_loaded = warehouse.fact.replace_partitions([year], staged)
        warehouse.spark.sql(
            f"INSERT INTO {warehouse.table(BACKFILL_LOG).name} SELECT ?, ?, ?, ?, now()",
            [name, year, run_number, rows_loaded],
        )
        completed_years[year] = run_number
    return completed_years


def resume_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill of 2020 to 2025 at 2023, resume it, and report each year."""
    tables = Tables(spark, data_dir)
    years = range(2020, 2026)
    warehouse = create_scratch_warehouse(tables)
    resume_backfill(
        warehouse, tables.flows, years, "history", lambda year: year == 2023
    )
    completed_years = resume_backfill(warehouse, tables.flows, years, "history")
    return summarise_stored_years(warehouse, "finished_in_run", completed_years)
