"""Load year partitions from typed source rows that include `flow` and `file_year`."""

import datetime
import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.columns import ColumnOrName, number_array
from tradewind.operators.facts import (
    fact_keys,
    flow_sums,
    has_non_null_keys,
    matches_file_year,
)
from tradewind.operators.series import collect_distinct_periods
from tradewind.plans.trial import create_scratch_warehouse
from tradewind.sources.tables import Tables
from tradewind.specs import FactSpec
from tradewind.storage.scratch import materialize, scratch_scope
from tradewind.storage.warehouse import Warehouse
from tradewind.trade import FACT

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedFact:
    """Fact rows staged in scratch space, and the number of source rows dropped for a null key."""

    rows: DataFrame
    dropped_rows: int


@dataclass(frozen=True)
class ReloadSummary:
    """The years and the loaded, quarantined and dropped row counts of one `reload_years` run."""

    years: list[int]
    fact_rows_loaded: int
    rows_set_aside: int
    rows_dropped: int


def stage_fact(flows: DataFrame, spec: FactSpec) -> StagedFact:
    """Eagerly aggregate `flows` into fact rows, counting dropped rows in the same pass."""
    sums, metrics = _stage_sums(flows, spec)
    valid_df = sums.filter(has_non_null_keys(spec))
    return StagedFact(
        _select_fact_columns(valid_df, spec),
        _report_dropped_rows(metrics["dropped"], spec),
    )


@scratch_scope()
def reload_years(
    warehouse: Warehouse, flows: DataFrame, years: Iterable[int] | None = None
) -> ReloadSummary:
    """Overwrite only the given year partitions, by default every file year in `flows`.

    A year with no rows is cleared. Rows whose year differs from their file's year are quarantined
    in a side table, since each reload would otherwise add them to their own year again. Apply them
    with `late_rows.merge_late_rows`.
    """
    spec = warehouse.dataset.fact
    if years is not None:
        years = sorted(years)
        flows = flows.filter(F.col("file_year").isin(years))
    # Off-year rows keep their flow and value, so a single source scan feeds both tables.
    is_off_year = ~matches_file_year(spec)
    off_year_cols = [
        F.when(is_off_year, F.col(name)).alias(name) for name in ("flow", spec.value)
    ]
    metric_exprs = [
        _count_source_rows(has_non_null_keys(spec) & is_off_year).alias("set_aside"),
        F.collect_set(F.when(_is_valid_file_year(), F.col("file_year"))).alias(
            "calendar_years"
        ),
    ]
    sums, metrics = _stage_sums(
        flows, spec, "file_year", *off_year_cols, notes=metric_exprs
    )
    if years is None:
        years = _collect_file_years(sums, metrics["calendar_years"])

    valid_df = sums.filter(has_non_null_keys(spec))
    # Skip the scan when there are no off-year rows, but still overwrite to clear stale entries.
    off_year_df = (
        valid_df.filter(is_off_year) if metrics["set_aside"] else valid_df.limit(0)
    )
    warehouse.table(spec.off_year_table).replace_partitions(years, off_year_df)
    rows_loaded = warehouse.fact.replace_partitions(
        years, _select_fact_columns(valid_df.filter(~is_off_year), spec)
    )
    rows_dropped = _report_dropped_rows(metrics["dropped"], spec)
    summary = ReloadSummary(years, rows_loaded, metrics["set_aside"], rows_dropped)
    log.info("%s: %s", warehouse.fact.name, summary)
    return summary


def _stage_sums(
    flows: DataFrame,
    spec: FactSpec,
    *extra_keys: ColumnOrName,
    notes: Iterable[Column] = ()
) -> tuple[DataFrame, dict]:
    """Materialize the sums and `source_rows` count per source key, including null keys.

    Also returns the metrics observed during the write: the number of source rows `dropped` for a
    null key, and the aggregates in `notes`.
    """
    groups = flows.groupBy(*spec.key_sources, *extra_keys)
    sums = groups.agg(*flow_sums(spec), F.count("*").alias("source_rows"))
    observation = Observation()
    rows_dropped = _count_source_rows(~has_non_null_keys(spec)).alias("dropped")
    staged = materialize(sums.observe(observation, rows_dropped, *notes))
    return staged, observation.get


def _is_valid_file_year() -> Column:
    return F.col("file_year").between(datetime.MINYEAR, datetime.MAXYEAR)


def _collect_file_years(sums: DataFrame, valid_years: list[int]) -> list[int]:
    """Return all file years in the staged sums: `valid_years` plus any out-of-range values.

    A corrupt column can hold an unbounded number of out-of-range years, so they are not collected
    during the write. The scan for them skips every file whose statistics rule them out.
    """
    valid_year_col = F.explode(number_array(valid_years, "bigint"))
    invalid_years = sums.filter(~_is_valid_file_year()).select("file_year")
    years = invalid_years.union(
        sums.sparkSession.range(1, numPartitions=1).select(valid_year_col)
    )
    return collect_distinct_periods(years, "file_year")


def _select_fact_columns(sums: DataFrame, spec: FactSpec) -> DataFrame:
    return sums.select(*fact_keys(spec), *spec.measures.values())


def _count_source_rows(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("source_rows"))))


def _report_dropped_rows(rows_dropped: int, spec: FactSpec) -> int:
    level = logging.WARNING if rows_dropped else logging.INFO
    log.log(level, "%s: %d source rows dropped for a null key", spec.name, rows_dropped)
    return rows_dropped


def build_fact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all export and import rows to one row per year, product, state and partner."""
    return stage_fact(Tables(spark, data_dir).flows, FACT).rows


def reload_year_query(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Reload one year from the source into a copy of the fact table and return the whole table."""
    tables = Tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables)
    reload_years(warehouse, tables.flows, [year])
    return warehouse.fact.read()
