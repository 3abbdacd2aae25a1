"""Tests for table storage: file layout, write validation and failure recovery."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    make_fact_df,
    list_partition_files,
    make_df,
    local_path,
    reopen,
    collect_rows,
)
from tradewind.errors import InputValidationError
from tradewind.storage.folders import Folder
from tradewind.storage.scratch import materialize, scratch_folder, scratch_scope
from tradewind.storage.table import Table
from tradewind.storage.warehouse import Warehouse
from tradewind.trade import COUNTRIES, STATES

PRIOR_YEAR_ROW = (2023, 1, "SP", 10, 5, None)
EXISTING_ROWS = [PRIOR_YEAR_ROW, PRIOR_YEAR_ROW, (2024, 1, "SP", 10, 7, 0)]


@pytest.fixture
def fact(spark, warehouse):
    warehouse.fact.append(make_fact_df(spark, EXISTING_ROWS))
    return warehouse.fact


def double_2024(rows):
    return rows.filter("co_ano = 2024").withColumn(
        "vl_fob_expo", F.col("vl_fob_expo") * 2
    )


def test_files_are_sorted_by_state_and_partner(warehouse, sample):
    warehouse.fact.overwrite(sample.fact)
    files = list_partition_files(warehouse, 2024)
    assert files
    for file in files:
        sort_keys = collect_rows(pq.read_table(file, columns=["sg_uf_ncm", "cod_pais"]))
        assert sort_keys == sorted(sort_keys)


def test_skewed_key_is_written_by_multiple_tasks(spark, warehouse, settings):
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k"})
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "2024 co_ano", "1 co_ncm", "'KA' sg_uf_ncm", "1 cod_pais", "id vl_fob_expo"
    )
    assert warehouse.fact.append(skewed_df) == 50_000
    assert len(list_partition_files(warehouse, 2024)) > 1


def test_replace_partitions_preserves_other_partition_files(spark, warehouse, fact):
    prior_year_files = list_partition_files(warehouse, 2023)
    new_row = (2024, 2, "MG", 20, 1, 1)
    assert fact.replace_partitions([2024], make_fact_df(spark, [new_row])) == 1
    assert_rows_equal(fact.read(), [PRIOR_YEAR_ROW, PRIOR_YEAR_ROW, new_row])
    assert list_partition_files(warehouse, 2023) == prior_year_files


def test_replace_partitions_with_empty_input_permanently_clears_partition(
    spark, warehouse, fact
):
    assert fact.replace_partitions([2024, 2030], make_fact_df(spark, [])) == 0
    assert_rows_equal(fact.read(), [PRIOR_YEAR_ROW, PRIOR_YEAR_ROW])
    assert_rows_equal(reopen(warehouse).fact.read(), [PRIOR_YEAR_ROW, PRIOR_YEAR_ROW])


@pytest.mark.parametrize(
    "row, message",
    [
        ((2024, None, "SP", 10, 1, 1), "must not be null"),
        ((2023, 1, "SP", 10, 1, 1), "co_ano in"),
    ],
)
def test_failed_partition_replacement_preserves_existing_rows(
    spark, fact, row, message
):
    with pytest.raises(Exception, match=message):
        fact.replace_partitions(
            [2024], make_fact_df(spark, [(2024, 2, "MG", 20, 1, 1), row])
        )
    assert_rows_equal(fact.read(), EXISTING_ROWS)


def test_append_rejects_entire_batch_with_null_or_missing_key(spark, fact):
    with pytest.raises(InputValidationError):
        fact.append(
            make_fact_df(spark, [(2025, 1, "SP", 10, 1, 1), (2025, 1, None, 10, 1, 1)])
        )
    with pytest.raises(InputValidationError, match="cod_pais"):
        fact.append(make_fact_df(spark, EXISTING_ROWS).drop("cod_pais"))
    assert_rows_equal(fact.read(), EXISTING_ROWS)


def test_append_defaults_missing_measure_to_zero_and_preserves_nulls(spark, fact):
    fact.append(make_fact_df(spark, [(2025, 1, "SP", 10, None, 9)]).drop("vl_fob_impo"))
    assert_rows_equal(fact.read(), [*EXISTING_ROWS, (2025, 1, "SP", 10, None, 0)])


def test_rewrite_is_idempotent_and_removes_staged_files(warehouse, fact):
    fact.rewrite("double", double_2024)
    reopen(warehouse).fact.rewrite("double", double_2024)
    assert_rows_equal(
        fact.read(), [PRIOR_YEAR_ROW, PRIOR_YEAR_ROW, (2024, 1, "SP", 10, 14, 0)]
    )
    assert not list(local_path(warehouse).glob("_changes/*/staged/*"))


@pytest.mark.parametrize(
    "owner, step", [(Folder, "mark"), (Table, "_insert"), (Folder, "move")]
)
def test_rewrite_is_applied_exactly_once_after_failure_at_any_step(
    warehouse, fact, monkeypatch, owner, step
):
    def inject_failure(*args, **kwargs):
        if step == "_insert":
            for file in list_partition_files(warehouse, 2024):
                file.write_bytes(b"made up for the test: a half-swapped partition")
        raise ConnectionError("lost")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(owner, step, inject_failure)
        fact.rewrite("double", double_2024)
    reopened_fact = reopen(warehouse).fact
    reopened_fact.rewrite("double", double_2024)
    assert_rows_equal(
        reopened_fact.read(),
        [PRIOR_YEAR_ROW, PRIOR_YEAR_ROW, (2024, 1, "SP", 10, 14, 0)],
    )


def make_dimension_updates(spark, warehouse, name):
    return {
        warehouse.table(COUNTRIES.table): make_df(
            spark, COUNTRIES.table, [(1, name, name)]
        ),
        warehouse.table(STATES.table): make_df(
            spark, STATES.table, [("SP", name, name)]
        ),
    }


def stored_names(warehouse):
    return [
        warehouse.table(spec.table).read().first()[1] for spec in (COUNTRIES, STATES)
    ]


def test_mid_write_failure_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.replace_together(make_dimension_updates(spark, warehouse, "old"))
    states = warehouse.table(STATES.table)
    failing_df = spark.range(9000, numPartitions=3).selectExpr(
        "string(id) sg_uf",
        "if(id < 8000, 'new', raise_error('lost')) no_uf",
        "'' no_regiao",
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace_together(
            make_dimension_updates(spark, warehouse, "new") | {states: failing_df}
        )
    with pytest.raises(Exception, match="lost"):
        states.overwrite(failing_df)
    assert stored_names(warehouse) == ["old", "old"]
    assert not list(local_path(warehouse).glob("_versions/staged/*"))


@pytest.mark.parametrize("moves", [1, 2])
def test_interrupted_table_swap_completes_on_reopen(
    spark, warehouse, monkeypatch, moves
):
    warehouse.replace_together(make_dimension_updates(spark, warehouse, "old"))
    allowed_moves = [Folder.move] * moves
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(Folder, "move", lambda *args: allowed_moves.pop()(*args))
        warehouse.replace_together(make_dimension_updates(spark, warehouse, "new"))
    assert stored_names(reopen(warehouse)) == ["new", "new"]


def test_delta_is_added_exactly_once_after_interrupted_move(
    spark, warehouse, fact, monkeypatch
):
    delta_rows = [(2024, 2, "MG", 20, 1, 1), (2025, 2, "MG", 20, 1, 1)]
    allowed_moves = [Folder.move]
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(Folder, "move", lambda *args: allowed_moves.pop()(*args))
        fact.add_delta("batch", make_fact_df(spark, delta_rows))
    reopened_fact = reopen(warehouse).fact
    reopened_fact.add_delta("batch", make_fact_df(spark, delta_rows))
    assert_rows_equal(reopened_fact.read(), EXISTING_ROWS + delta_rows)


def test_rejects_namespace_bound_to_another_location(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="already belongs"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.namespace)


def test_rejects_existing_table_without_dynamic_partition_overwrite(spark, warehouse):
    table_name = f"{warehouse.namespace}.f_trading"
    make_fact_df(spark, EXISTING_ROWS).write.partitionBy("co_ano").saveAsTable(
        table_name
    )
    with pytest.raises(ValueError, match="partitionOverwriteMode"):
        warehouse.fact.read()


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Folder(spark, file).uri.startswith(Folder(spark, checkpoint_dir).uri)


def test_scratch_scope_cleans_up_only_folders_created_in_scope(spark):
    outer_folder = scratch_folder(spark, "test")
    with scratch_scope():
        scoped_folder = scratch_folder(spark, "test")
        for folder in (outer_folder, scoped_folder):
            folder.mark("file")
    assert (outer_folder.names(), scoped_folder.names()) == (["file"], [])
