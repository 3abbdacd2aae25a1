"""Merge late-arriving rows from a later year's file into the closed years they belong to.

The source restates its files every month, so each delivery overlaps the previous one. A ledger
records what has been merged from each file, and only the delta is applied. A ledger entry is valid
once its change is committed to the fact table, and until its year is reloaded or deleted.
"""

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.columns import any_of
from tradewind.functions.money import total
from tradewind.operators.facts import add_sums, fact_keys, flow_sums, has_non_null_keys
from tradewind.operators.series import collect_distinct_periods
from tradewind.plans.trial import create_scratch_warehouse
from tradewind.sources.tables import Tables
from tradewind.specs import MONEY, FactSpec, TableSpec
from tradewind.storage.deltas import compact_deltas
from tradewind.storage.scratch import materialize, scratch_scope
from tradewind.storage.table import Table
from tradewind.storage.warehouse import Warehouse
from tradewind.trade import FACT


@scratch_scope()
def merge_late_rows(
    warehouse: Warehouse, flows: DataFrame, batch_id: str = ""
) -> DataFrame:
    """Upsert the late-arriving rows in `flows`, rewriting only the affected year partitions.

    `flows` must contain complete files, each identified by `flow` and `file_year`. Resubmitting a
    file adds only its new data and retracts data it no longer contains. To submit a file in
    separate parts, give each part its own `batch_id`.

    Returns the files' late keys with the `action` that first applied them: `updated` or `inserted`.
    """
    spec = warehouse.dataset.fact
    fact = warehouse.fact
    ledger = warehouse.table(_ledger_spec(spec))
    year_col = spec.year.name
    change_id = next(
        number for number in count() if not fact.has_applied(f"late-{number}")
    )

    sums = materialize(_aggregate_late_rows(flows, spec))
    files = sums.select("flow", "file_year").distinct().collect()
    batch_filter = (F.col("batch") == batch_id) & any_of(
        (F.col("flow") == flow) & (F.col("file_year") == file_year)
        for flow, file_year in files
    )
    late_df = sums.filter(F.isnotnull(year_col)).withColumn("offered", F.lit(1))
    years = collect_distinct_periods(
        late_df.select(year_col).union(
            ledger.read().filter(batch_filter).select(year_col)
        ),
        year_col,
    )
    load_number = _load_number_map(fact, years)[F.col(year_col)]

    def read_ledger_before(cutoff_id: int) -> DataFrame:
        return ledger.read().filter(
            batch_filter
            & (F.col("load") == load_number)
            & (F.col("change") < cutoff_id)
        )

    deltas = materialize(_compute_deltas(late_df, read_ledger_before(change_id), spec))
    if affected_years := collect_distinct_periods(deltas, year_col):
        existing_df = fact.read().filter(F.col(year_col).isin(affected_years))
        audit_cols = {
            "batch": F.lit(batch_id),
            "load": load_number,
            "change": F.lit(change_id),
        }
        ledger.overwrite(
            _with_merge_action(deltas, existing_df, spec).withColumns(audit_cols)
        )
        batch = deltas.groupBy(*spec.key_names).agg(*flow_sums(spec))
        compact_deltas(fact, partial(add_sums, spec=spec), only=affected_years)
        fact.rewrite(
            f"late-{change_id}",
            lambda df: add_sums(
                df.filter(F.col(year_col).isin(affected_years)), batch, spec
            ),
        )
        change_id += 1
    by_key = read_ledger_before(change_id).groupBy(*spec.key_names)
    actions = by_key.agg(
        F.min_by("action", "change").alias("action"), F.sum("offered").alias("n")
    )
    return actions.filter(F.col("n") > 0).drop("n")


def _ledger_spec(spec: FactSpec) -> TableSpec:
    """Build the ledger spec. `offered` is 1 if a file added the key, -1 if it removed it, else 0."""
    source_cols = {"batch": "string", "flow": "string", "file_year": "bigint"}
    key_cols = {key.name: key.sql_type for key in spec.keys}
    delta_cols = {spec.value: MONEY, "offered": "int", "action": "string"}
    columns = source_cols | key_cols | delta_cols | {"load": "int", "change": "int"}
    return TableSpec(f"{spec.name}_late_ledger", columns, partition_by=("change",))


def _aggregate_late_rows(flows: DataFrame, spec: FactSpec) -> DataFrame:
    """Sum late rows per file and key. Other rows form one null-key row marking the file as seen."""
    is_late = has_non_null_keys(spec) & (F.col(spec.year.source) < F.col("file_year"))
    masked = flows.withColumns(
        {name: F.when(is_late, F.col(name)) for name in spec.key_sources}
    )
    groups = masked.groupBy("flow", "file_year", *fact_keys(spec))
    return groups.agg(total(spec.value).alias(spec.value))


def _load_number_map(fact: Table, years: list[int]) -> Column:
    map_args = (
        F.lit(number) for year in years for number in (year, fact.load_number(year))
    )
    return F.create_map(*map_args).cast("map<bigint, int>")


def _compute_deltas(
    late_df: DataFrame, applied_df: DataFrame, spec: FactSpec
) -> DataFrame:
    reversals = applied_df.withColumns(
        {name: -F.col(name) for name in (spec.value, "offered")}
    )
    return (
        late_df.unionByName(reversals.select(late_df.columns))
        .groupBy("flow", "file_year", *spec.key_names)
        .agg(total(spec.value).alias(spec.value), F.sum("offered").alias("offered"))
        .filter((F.col(spec.value) != 0) | (F.col("offered") != 0))
    )


def _with_merge_action(
    deltas: DataFrame, existing_df: DataFrame, spec: FactSpec
) -> DataFrame:
    join_keys = list(spec.key_names)
    existing_keys = (
        existing_df.select(join_keys).distinct().withColumn("action", F.lit("updated"))
    )
    return deltas.join(existing_keys, join_keys, "left").fillna({"action": "inserted"})


def merge_late_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving rows into a copy of the fact table and return the affected rows."""
    tables = Tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables)
    actions = merge_late_rows(warehouse, tables.flows)
    return warehouse.fact.read().join(actions, list(FACT.key_names))
