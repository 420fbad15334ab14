"""Test the table store, output publishing and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from cohortflow.session import create_local_dataframe, run_concurrently
from cohortflow.sources import scratch
from cohortflow.sources.delimited import read_stage, write_stage, write_vocabulary
from cohortflow.sources.filesystem import publish_output
from cohortflow.sources.parquet import save_table
from cohortflow.sources.store import Table, TableStore
from cohortflow.sources.text import read_numbered_lines, write_lines
from tests.compare import assert_rows, text_lines

KEYED_TABLE = Table("keyed", "id long, amount long", key=("id",))
LOG_TABLE = Table("log", "id long, amount long")


def test_upserts_and_deletes_match_dict_semantics(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cohortflow.sources.store._MERGE_AT", 3)
    store = TableStore(spark, str(tmp_path))
    rng = random.Random(0)
    expected_state, expected_log = {}, []
    for _ in range(11):
        changes = [(key, rng.choice([None, 1, 2])) for key in rng.sample(range(9), 4)]
        changes_df = create_local_dataframe(spark, changes, KEYED_TABLE.schema)
        with store.commit() as commit:
            commit.write(KEYED_TABLE, changes_df, delete=col("amount").isNull())
            commit.write(LOG_TABLE, changes_df)
        expected_state.update(changes)
        expected_log += changes
        assert_rows(
            store.read(KEYED_TABLE),
            [item for item in expected_state.items() if item[1]],
        )
    assert_rows(store.read(LOG_TABLE), expected_log)
    assert (
        len(list((tmp_path / "log").iterdir())) - len(store.unused_folders(LOG_TABLE))
        == 3
    )


def test_aborted_commit_leaves_table_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(OSError), store.commit(batch_id=0) as commit:
        commit.write(
            LOG_TABLE, create_local_dataframe(spark, [(1, 1)], LOG_TABLE.schema)
        )
        assert commit.read(LOG_TABLE).count() == 1
        raise OSError
    assert store.read(LOG_TABLE).isEmpty() and not store.has_batch(0)
    assert len(store.unused_folders(LOG_TABLE)) == 1


def test_second_concurrent_commit_fails(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        slow_commit.write(
            LOG_TABLE, create_local_dataframe(spark, [(1, 1)], LOG_TABLE.schema)
        )
        with store.commit() as fast_commit:
            fast_commit.write(
                LOG_TABLE, create_local_dataframe(spark, [(2, 2)], LOG_TABLE.schema)
            )
    assert_rows(store.read(LOG_TABLE), [(2, 2)])


def test_overwrite_backs_up_previous_output(spark, tmp_path):
    save_table(spark.range(3), str(tmp_path / "result"))
    assert save_table(spark.range(2), str(tmp_path / "result")).count() == 2
    (backup_dir,) = tmp_path.glob("_result.previous-*")
    assert spark.read.parquet(*map(str, backup_dir.glob("part-*"))).count() == 3


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "result")
    save_table(spark.range(3), path)
    with pytest.raises(ZeroDivisionError):
        publish_output(
            spark,
            path,
            lambda staging_path: spark.range(1).write.parquet(staging_path) or 1 / 0,
        )
    assert spark.read.parquet(path).count() == 3


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        save_table(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (uri,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(spark.conf.get("spark.checkpoint.dir")).as_uri() in uri


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file() -> Path:
        (uri,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
        return Path(urlparse(uri).path)

    unscoped_path = write_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and write_scratch_file().exists()
    assert not any(path.exists() for path in scoped_paths)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("split_bytes", [100, 10**8])
def test_lines_are_numbered_in_file_order(spark, tmp_path, configure, split_bytes):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.openCostInBytes", 1)
    lines = []
    for name, count in {"a.txt": 3, "b.txt": 0, "c.txt": 200, "d e.txt": 40}.items():
        file_lines = [
            f"{name} {number}" if number % 7 else "" for number in range(count)
        ]
        (tmp_path / name).write_text("".join(f"{line}\n" for line in file_lines))
        lines += file_lines
    numbered_df = read_numbered_lines(spark, str(tmp_path)).select("line_id", "line")
    assert_rows(numbered_df, enumerate(lines, start=1))


def test_text_round_trip_preserves_order_and_byte_order_marks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cohortflow.operators.ordering._MAX_SORTED_PARTS", 3)
    rows = [(number, f"\ufeff{number}") for number in range(1, 30)]
    write_lines(
        create_local_dataframe(spark, rows[::-1], "id long, line string"),
        f"{tmp_path}/text",
        ["id"],
    )
    assert len(list(tmp_path.glob("text/part-*"))) == 3
    assert_rows(
        read_numbered_lines(spark, f"{tmp_path}/text").select("line_id", "line"), rows
    )


def test_line_breaks_in_codes_are_escaped_and_round_trip(spark, tmp_path):
    codes = ["LAB1\nx", "a\r\nb", r"a\nb", "\\\n", 'q",\n', "end\\", "", None]
    codes_df = create_local_dataframe(
        spark, list(enumerate(codes)), "idx int, event_id string"
    )
    write_stage(codes_df, f"{tmp_path}/stage")
    assert len(text_lines(tmp_path / "stage")) == len(codes)
    assert_rows(
        read_stage(spark, f"{tmp_path}/stage", codes_df.schema), enumerate(codes)
    )
    write_vocabulary(codes_df.filter("idx < 3"), f"{tmp_path}/vocabulary")
    assert text_lines(tmp_path / "vocabulary") == [
        r"0 LAB1\nx",
        r"1 a\r\nb",
        r"2 a\\nb",
    ]
