from collections import Counter

import pytest

import corpus_pipeline
from cohortflow.llm.corpus import store
from cohortflow.session import create_local_dataframe
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, prose
from tests.llm.test_toxicity import LABELS_SCHEMA, make_examples

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


def write_tables(spark, data_dir, rows, labels):
    make_corpus_df(spark, rows, EXTRA_COLUMNS_DDL).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_dataframe(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    near_duplicates = [
        (301, f"{prose(301, 200)}\nall rights reserved"),
        (302, f"{prose(302, 200)}\nall rights reserved."),
        (303, prose(301, 200)),
        (304, prose(302, 190)),
    ]
    rows_with_source = [
        (*row, "en", "web" if row[0] % 4 else "books", 0)
        for row in make_examples(range(10, 200))
    ]
    rows = rows_with_source + [
        (*row, None, None, None) for row in near_duplicates + make_edge_case_rows()
    ]
    docs_df = write_tables(
        spark, tmp_path, rows, [(k, int(k % 5 == 0)) for k in range(150)]
    )
    columns = docs_df.columns
    input_ids = Counter(row[0] for row in rows)
    dropped_by_stage = {}

    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs_df = store(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.columns == columns
        output_rows = docs_df.collect()
        assert {value for row in output_rows for value in row[5:]} == {"extra"}
        if name != "toxicity":
            assert all(
                row.n_chars == len(row.text)
                for row in output_rows
                if row.text is not None
            )
            assert all(
                row.text == prose(302, 200) for row in output_rows if row.doc_id == 302
            )
        output_ids = Counter(row.doc_id for row in output_rows)
        assert output_ids <= input_ids
        dropped_by_stage[name], input_ids = input_ids - output_ids, output_ids

    assert set(dropped_by_stage["toxicity"]) == set(range(10, 200, 5))
    assert dropped_by_stage["line_dedup"] == {303: 1}
    assert dropped_by_stage["jaccard_join"] == {304: 1, 9020: 2}
    assert dropped_by_stage["mixing"]
    first_pieces = pack(spark, docs_df, str(tmp_path)).filter("start = 0").collect()
    assert Counter(row.doc_id for row in first_pieces) == input_ids


@pytest.mark.parametrize(
    "sizes, expected",
    [
        pytest.param([93], [93], id="single"),
        pytest.param([50, 50, 50], [50, 50, 50], id="equal"),
        pytest.param([110, 100], [110, 100], id="flat_enough"),
        # Two sources reach the target entropy at 1.398:1, capping the larger at 69.9 documents.
        pytest.param([75, 50], [69, 50], id="uneven"),
        pytest.param([199, 1], [159, 1], id="tiny_source"),
    ],
)
def test_downsamples_sources_only_as_required_by_weights(spark, sizes, expected):
    sources = [str(source) for source, size in enumerate(sizes) for _ in range(size)]
    rows = [(k, prose(k, 7), source) for k, source in enumerate(sources)]
    mixed = corpus_pipeline.mix_sources(
        spark, make_corpus_df(spark, rows, ", source string"), ""
    ).collect()
    assert len({row.doc_id for row in mixed}) == len(mixed)
    assert Counter(int(row.source) for row in mixed) == dict(enumerate(expected))


def test_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
