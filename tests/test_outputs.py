"""Tests for the output files that queries write in addition to returning a result."""

import pyarrow.parquet as pq
import pytest

from cohortflow.queries import features, files
from tests import tables
from tests.compare import text_lines


@pytest.fixture
def run(spark, hostile, tmp_path):
    return lambda query: (
        query(spark, hostile, f"{tmp_path}/out").collect(),
        tmp_path / "out",
    )


def test_writes_feedback_samples(run):
    rows, output_dir = run(files.export_feedback_samples)
    assert rows and sorted(text_lines(output_dir)) == sorted(row.line for row in rows)


def test_writes_train_and_test_splits(run):
    rows, output_dir = run(features.train_test_split)
    for split in ("training", "testing"):
        assert text_lines(output_dir / split) == [
            row.line for row in sorted(rows) if row.split == split
        ]


def test_writes_samples_including_prediction_window(run):
    rows, output_dir = run(features.samples_including_prediction_window)
    assert rows and text_lines(output_dir) == [row.line for row in sorted(rows)]


def test_writes_vocabulary_in_index_order(run):
    rows, output_dir = run(features.feature_vocabulary)
    sorted_rows = sorted(rows, key=lambda row: row.idx)
    assert rows and text_lines(output_dir) == [
        f"{row.idx} {row.event_id}" for row in sorted_rows
    ]


def test_quarantines_invalid_sample_lines(run):
    rows, output_dir = run(files.validate_svmlight_files)
    quarantined = {
        row["line_id"]: row["status"] for row in pq.read_table(output_dir).to_pylist()
    }
    assert quarantined and quarantined == {
        row.line_id: row.status for row in rows if row.status != "ok"
    }


def test_quarantines_unparseable_sample_lines(run, hostile):
    rows, output_dir = run(files.load_svmlight_files)
    lines = {
        row["line_id"]: row["line"] for row in tables.read(hostile, "sample_lines")
    }
    quarantined = {
        row["line_id"]: row["line"] for row in pq.read_table(output_dir).to_pylist()
    }
    assert (
        quarantined
        == {key: lines[key] for key in lines.keys() - {row.line_id for row in rows}}
        != {}
    )
