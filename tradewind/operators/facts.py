"""Aggregate source rows to the grain of a fact table, for any `FactSpec`."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.money import total
from tradewind.operators.joins import salted_join
from tradewind.specs import FactSpec


def union_flows(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming sources, tagging each row with its flow name in `flow`."""
    tagged = [df.withColumn("flow", F.lit(flow)) for flow, df in sources.items()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def has_non_null_keys(spec: FactSpec) -> Column:
    """Return a predicate for source rows with no null key columns."""
    return reduce(lambda left, right: left & right, map(F.isnotnull, spec.key_sources))


def matches_file_year(spec: FactSpec) -> Column:
    """Return a predicate for source rows whose year matches that of their source file."""
    return F.col(spec.year.source) == F.col("file_year")


def fact_keys(spec: FactSpec) -> list[Column]:
    """Return the source key columns, cast and renamed to match the fact schema."""
    return [F.col(key.source).cast(key.sql_type).alias(key.name) for key in spec.keys]


def flow_sums(spec: FactSpec) -> list[Column]:
    """Return aggregates that sum each flow into its own measure, or 0 if the flow is absent.

    On unioned flows, this is equivalent to a full outer join of the per-flow sums, but needs one
    shuffle of partial sums instead of two shuffles and a join.
    """
    return [
        total(F.when(F.col("flow") == flow, F.col(spec.value))).alias(measure)
        for flow, measure in spec.measures.items()
    ]


def build_fact(flows: DataFrame, spec: FactSpec, *extra_keys: str) -> DataFrame:
    """Build one fact row per key found in any flow. Rows with a null key are dropped."""
    return (
        flows.filter(has_non_null_keys(spec))
        .groupBy(*fact_keys(spec), *extra_keys)
        .agg(*flow_sums(spec))
    )


def sum_by_key(fact: DataFrame, spec: FactSpec, *extra_keys: str) -> DataFrame:
    """Sum the fact measures by key, treating null measures as 0."""
    sums = [total(measure).alias(measure) for measure in spec.measures.values()]
    return fact.groupBy(*spec.key_names, *extra_keys).agg(*sums)


def add_sums(stored: DataFrame, batch: DataFrame, spec: FactSpec) -> DataFrame:
    """Upsert `batch`, summing the stored and new measures into one row per batch key.

    Other stored rows are unchanged. `stored` is the DataFrame supplied by `Table.rewrite`. Its rows
    are salted by file name and row index range, so a key is split however many stored rows it has.
    """
    keys = list(spec.key_names)
    columns = list(spec.table.columns)
    file_chunk = F.struct("file_name", F.shiftright("row_index", 16))
    batch_keys = batch.select(keys).distinct().withColumn("touched", F.lit(True))
    flagged = salted_join(stored, batch_keys, keys, file_chunk, "left")
    sums = sum_by_key(
        flagged.filter("touched").select(columns).union(batch.select(columns)), spec
    )
    return flagged.filter(F.isnull("touched")).select(columns).unionByName(sums)
