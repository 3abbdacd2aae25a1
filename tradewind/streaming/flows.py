"""Streaming jobs for typed export and import records.

No watermark is set, so late records always count towards their own year and month.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.labels import chapter_label
from tradewind.functions.money import total
from tradewind.functions.periods import has_valid_month
from tradewind.operators.facts import (
    add_sums,
    build_fact,
    flow_sums,
    has_non_null_keys,
    union_flows,
)
from tradewind.operators.lookups import with_hierarchy, with_labels, with_state
from tradewind.operators.totals import with_balance
from tradewind.reports.partners import country_concentration, top_partner_by_year
from tradewind.sources.tables import Tables
from tradewind.specs import MONEY, TableSpec
from tradewind.storage.deltas import COMPACTION_THRESHOLD, compact_deltas
from tradewind.storage.scratch import materialize
from tradewind.storage.warehouse import Warehouse
from tradewind.streaming.runner import StreamJob, replay
from tradewind.trade import EXPORT, EXPORT_FLOWS, FACT, IMPORT, IMPORT_FLOWS

MONTHLY_TOTALS = TableSpec(
    "monthly_totals",
    {
        "co_ano": "bigint",
        "co_mes": "bigint",
        "no_regiao": "string",
        "no_sh2_por": "string",
        "exports": MONEY,
        "imports": MONEY,
        "balance": MONEY,
    },
    partition_by=("co_ano",),
    cluster_by=("co_mes",),
)
PARTNER_METRICS = TableSpec(
    "partner_metrics",
    {
        "co_ano": "bigint",
        "exports": MONEY,
        "hhi": "double",
        "top_partner": "string",
        "top_share": "double",
    },
    partition_by=("co_ano",),
)


def create_fact_job(
    warehouse: Warehouse, flows: DataFrame, name: str = "fact"
) -> StreamJob:
    """Create a job that incrementally adds each micro-batch's sums to the fact table.

    Sums are appended as delta files that reports see immediately, so cost scales with batch size
    rather than table size. When a year's deltas exceed the compaction threshold, the year is
    compacted to one row per key; `compact_fact` does this for all years.

    The table is the only state, so the job can write to a fact table populated by batch loads.
    Each change is identified by the stream's `name` and the batch ID, making retries idempotent.
    """
    spec = warehouse.dataset.fact
    fact_table = warehouse.fact

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        fact_table.add_delta(f"{name}-{batch_id}", build_fact(batch_df, spec))
        compact_fact(warehouse, COMPACTION_THRESHOLD)

    # Each micro-batch includes all of the stream's columns, so prune them before `foreachBatch`.
    pruned_df = flows.select("flow", *spec.key_sources, spec.value)
    return StreamJob(warehouse, name, pruned_df, upsert_batch)


def compact_fact(warehouse: Warehouse, threshold: float = 0.0) -> None:
    """Merge streamed sums into the fact table by key where a year's delta share exceeds `threshold`."""
    compact_deltas(
        warehouse.fact, partial(add_sums, spec=warehouse.dataset.fact), threshold
    )


def create_monthly_totals_job(
    warehouse: Warehouse,
    flows: DataFrame,
    states: DataFrame,
    products: DataFrame,
    hierarchy: DataFrame,
    labels: DataFrame,
) -> StreamJob:
    """Create a job that maintains running totals by month, region and chapter label.

    State is bounded by the calendar and dimensions, so each micro-batch can write the full result.
    """
    table = warehouse.table(MONTHLY_TOTALS)
    enriched_df = with_state(
        flows.filter(has_non_null_keys(FACT) & has_valid_month()), states, "no_regiao"
    )
    enriched_df = with_labels(
        with_hierarchy(enriched_df, products, hierarchy, "co_sh2", "no_sh2_por"), labels
    )
    totals_df = (
        enriched_df.groupBy(
            "co_ano", "co_mes", "no_regiao", chapter_label("por").alias("no_sh2_por")
        )
        .agg(*flow_sums(FACT))
        .withColumnsRenamed({"vl_fob_expo": "exports", "vl_fob_impo": "imports"})
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.overwrite(with_balance(batch_df))

    return StreamJob(
        warehouse, table.spec.name, totals_df, write_batch, is_aggregate=True
    )


def create_partner_metrics_job(
    warehouse: Warehouse, exports: DataFrame, countries: DataFrame
) -> StreamJob:
    """Create a job that writes yearly exports, partner concentration and top partner every batch.

    State holds one sum per year and partner; the metrics reuse the batch report logic.
    """
    table = warehouse.table(PARTNER_METRICS)
    partner_totals_df = (
        exports.filter(has_non_null_keys(FACT))
        .groupBy("co_ano", F.col("co_pais").alias("cod_pais"))
        .agg(total("vl_fob").alias("vl_fob_expo"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = materialize(batch_df)
        yearly_df = totals_df.groupBy("co_ano").agg(
            total("vl_fob_expo").alias("exports")
        )
        top_partner_df = top_partner_by_year(totals_df, countries).withColumnsRenamed(
            {"no_pais": "top_partner", "share": "top_share"}
        )
        table.overwrite(
            yearly_df.join(country_concentration(totals_df), "co_ano").join(
                top_partner_df, "co_ano"
            )
        )

    return StreamJob(
        warehouse, table.spec.name, partner_totals_df, write_batch, is_aggregate=True
    )


def stream_build_fact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all export and import rows into an empty fact table and return its contents."""
    warehouse = Warehouse.scratch(spark)

    def make_job(exports: DataFrame, imports: DataFrame) -> StreamJob:
        return create_fact_job(
            warehouse, union_flows({EXPORT: exports, IMPORT: imports})
        )

    replay(
        Tables(spark, data_dir),
        [EXPORT_FLOWS, IMPORT_FLOWS],
        F.col("file_year"),
        make_job,
    )
    compact_fact(warehouse)
    return warehouse.fact.read()


def stream_enriched_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all export and import rows and return monthly totals by region and chapter."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    dimensions = (tables.states, tables.products, tables.hierarchy, tables.labels)

    def make_job(exports: DataFrame, imports: DataFrame) -> StreamJob:
        flows = union_flows({EXPORT: exports, IMPORT: imports})
        return create_monthly_totals_job(warehouse, flows, *dimensions)

    replay(tables, [EXPORT_FLOWS, IMPORT_FLOWS], F.col("file_year"), make_job)
    return warehouse.table(MONTHLY_TOTALS).read()


def stream_partner_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all export rows and return each year's partner concentration and top partner."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def make_job(exports: DataFrame) -> StreamJob:
        return create_partner_metrics_job(warehouse, exports, tables.countries)

    replay(tables, [EXPORT_FLOWS], F.col("file_year"), make_job)
    return warehouse.table(PARTNER_METRICS).read()
