"""Detect new markets: products exported to a partner country for the first time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.money import total
from tradewind.functions.periods import has_valid_month
from tradewind.sources.tables import Tables
from tradewind.specs import MONEY, TableSpec
from tradewind.storage.deltas import COMPACTION_THRESHOLD, compact_deltas
from tradewind.storage.scratch import materialize
from tradewind.storage.warehouse import Warehouse
from tradewind.streaming.runner import StreamJob, replay
from tradewind.trade import EXPORT_FLOWS

_MARKET_KEYS = ["co_ncm", "co_pais"]

# Late data can change a market's first year but not its bucket, so updates stay in one partition.
_NUM_BUCKETS = 8

NEW_MARKETS = TableSpec(
    "new_markets",
    {
        "co_ncm": "bigint",
        "co_pais": "bigint",
        "first_year": "bigint",
        "first_month": "bigint",
        "first_value": MONEY,
        "bucket": "int",
    },
    partition_by=("bucket",),
    cluster_by=("co_ncm",),
)


def get_markets_before(fact: DataFrame, year: int) -> DataFrame:
    """Return the distinct (product, partner) pairs with exports before `year`."""
    prior_exports_df = fact.filter(
        (F.col("co_ano") < year) & (F.col("vl_fob_expo") > 0)
    )
    return prior_exports_df.select(
        "co_ncm", F.col("cod_pais").alias("co_pais")
    ).distinct()


def create_new_markets_job(
    warehouse: Warehouse, exports: DataFrame, known_markets: DataFrame
) -> StreamJob:
    """Create a job that tracks the first export month and value of markets not in `known_markets`.

    A late row for an earlier month replaces the record; one for the same month adds to its value.
    Batches only append deltas, which are compacted periodically, so read through `new_markets`.
    """
    table = warehouse.table(NEW_MARKETS)
    valid_df = exports.dropna(subset=_MARKET_KEYS).filter(
        has_valid_month() & (F.col("vl_fob") > 0)
    )
    candidates_df = valid_df.select(
        *_MARKET_KEYS,
        F.col("co_ano").alias("first_year"),
        F.col("co_mes").alias("first_month"),
        F.col("vl_fob").alias("first_value"),
        F.pmod(F.hash(*_MARKET_KEYS), _NUM_BUCKETS).alias("bucket"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add_delta(
            f"batch-{batch_id}",
            _aggregate_first_month(batch_df).join(
                known_markets, _MARKET_KEYS, "left_anti"
            ),
        )
        compact_deltas(
            table,
            lambda base_df, delta_df: _aggregate_first_month(
                base_df.unionByName(delta_df)
            ),
            COMPACTION_THRESHOLD,
        )

    return StreamJob(warehouse, table.spec.name, candidates_df, upsert_batch)


def new_markets(warehouse: Warehouse) -> DataFrame:
    """Return one row for each new market detected so far."""
    return _aggregate_first_month(warehouse.table(NEW_MARKETS).read()).drop("bucket")


def _aggregate_first_month(df: DataFrame) -> DataFrame:
    """Return each market's earliest month and the total value for that month."""
    month_keys = ["first_year", "first_month"]
    total_value = total("first_value").alias("first_value")
    monthly_df = df.groupBy(*_MARKET_KEYS, "bucket", *month_keys).agg(total_value)
    month_rank = F.row_number().over(
        Window.partitionBy(_MARKET_KEYS).orderBy(month_keys)
    )
    return (
        monthly_df.withColumn("place", month_rank)
        .filter(F.col("place") == 1)
        .drop("place")
    )


def stream_new_markets_query(
    spark: SparkSession, data_dir: str, since: int = 2020
) -> DataFrame:
    """Stream all export rows and return markets with no fact table exports before year `since`."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    known_markets = materialize(get_markets_before(tables.fact, since))

    def make_job(exports: DataFrame) -> StreamJob:
        return create_new_markets_job(warehouse, exports, known_markets)

    replay(tables, [EXPORT_FLOWS], F.col("file_year"), make_job)
    return new_markets(warehouse)
