import random
from collections import Counter

import pytest

from cohortflow.llm.line_dedup import dedup_lines
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, prose


def is_within_one_edit(left: str, right: str) -> bool:
    left, right = sorted([left, right], key=len)
    if len(right) - len(left) > 1:
        return False
    prefix_len = next(
        (k for k, (a, b) in enumerate(zip(left, right)) if a != b), len(left)
    )
    return left[prefix_len + (len(left) == len(right)) :] == right[prefix_len + 1 :]


def reference_line_dedup(rows: list[tuple], max_edits: int) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: -1 if row[0] is None else row[0]
    ):
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        for line in lines:
            stripped = line.strip(" \t\r")
            candidates = [
                prev
                for prev in seen
                if max_edits and min(len(prev), len(stripped)) >= 10
            ]
            if not stripped or not (
                stripped in seen
                or any(is_within_one_edit(stripped, prev) for prev in candidates)
            ):
                kept_lines.append(line)
            seen.add(stripped)
        results[doc_id, text] = (
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return Counter((row[0], *results[row]) for row in rows)


def apply_random_edits(line: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        pos = rng.choice(
            [0, len(line), len(line) - 1, len(line) // 2, rng.randrange(len(line))]
        )
        line = (
            line[:pos] + rng.choice(["", "q", "😀"]) + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    base_lines = [
        prose(n_words, n_words) for n_words in (2, 3, 5, 8, 17, 19, 20, 21, 40, 400)
    ]
    base_lines += ["aaaaaaaaaaab", "abababababababab", "short"]

    def make_line() -> str:
        content = apply_random_edits(rng.choice(base_lines), rng.randint(0, 2), rng)
        return content + rng.choice(["", "\r", "\n"])

    long_line = prose(5, 40_000)
    texts = ["\n".join(make_line() for _ in range(8)) for _ in range(60)]
    texts += [
        long_line,
        long_line[:150_000] + "q" + long_line[150_000:],
        "q" + long_line[:9] + "q" + long_line[9:],
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


def collect_row_counts(df) -> Counter:
    return Counter(
        map(tuple, df.select("doc_id", "text", "n_lines", "n_removed").collect())
    )


@pytest.mark.parametrize("max_edits", [0, 1])
def test_matches_brute_force_reference(spark, rows, max_edits):
    docs_df = make_corpus_df(spark, rows)
    result_df = dedup_lines(docs_df, max_edits)
    assert collect_row_counts(result_df) == reference_line_dedup(rows, max_edits)
    assert result_df.columns == [*docs_df.columns, "n_lines"]
    assert result_df.select("numbers", "`odd.name`").distinct().collect() == [
        ("extra", "extra")
    ]


def test_detects_edit_when_only_longer_line_is_split_further(spark):
    # Synthetic lines whose segments reach 96 and 97 characters after zero, one or two splits.
    pairs = []
    for length in (95, 96, 97, 1311, 1536, 24_576):
        for pos in (0, length // 2, length):
            for direction in (1, -1):
                line = prose(len(pairs), length).replace(" ", "_")[:length]
                pairs.append([line, f"{line[:pos]}.{line[pos:]}"][::direction])
    rows = list(enumerate(line for pair in pairs for line in pair))
    actual = collect_row_counts(dedup_lines(make_corpus_df(spark, rows)))
    assert sum(n_removed for *_, n_removed in actual) == len(pairs)
    assert actual == reference_line_dedup(rows, 1)


def test_deduplicates_skewed_lines_and_variants_without_broadcast(spark, as_if_huge):
    rows = [
        (k, f"a footer on every page\npage {chr(0x4E00 + k)} of this book")
        for k in range(300)
    ]
    assert collect_row_counts(
        dedup_lines(make_corpus_df(spark, rows))
    ) == reference_line_dedup(rows, 1)


def test_empty_input(spark):
    assert dedup_lines(make_corpus_df(spark, [])).collect() == []


def test_rejects_max_edits_above_one(spark):
    with pytest.raises(ValueError, match="max_edits"):
        dedup_lines(make_corpus_df(spark, []), 2)
