"""Corpus-wide line deduplication using a deletion-neighbourhood join.

A *variant* of a line is the hash of the prefix and suffix around one deleted span. Two lines are
within one edit if and only if they share a variant that deletes at most one character. All lines
with such a variant are within one edit of each other, so each is joined only to the earliest,
avoiding an all-pairs join. The edit distance is then verified on the full lines.

Generating a variant per character would take many times the size of the corpus. Lines within one
edit also match when the whole block around the edit is deleted, so deletions are refined from
coarse to fine: halves, sixteenths of a shared half, and so on down to characters. This pruning
produces no false negatives.

Only built-in functions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    flatten,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from cohortflow.llm.corpus import (
    digest,
    document_key,
    store,
    stored_step,
    unnest_row,
    nest_row,
)
from cohortflow.llm.expressions import binary_search_last, let
from cohortflow.operators.joins import lookup_join

_BLOCKS = 16

# Spans of up to this many characters are not split into smaller blocks.
_MAX_SHORT_SPAN = 96


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 10) -> DataFrame:
    """Remove lines that are within ``max_edits`` (0 or 1) of an earlier line in ``docs``.

    An edit inserts, deletes or replaces a character. Lines are split on line feeds and compared
    after trimming spaces, tabs and carriage returns. One edit can change the meaning of a very
    short line, so lines under ``min_chars`` characters must match exactly. Blank lines are always
    kept. Lines are ordered by ``doc_id`` (nulls first) and then by position in the text; an earlier
    line counts even if it is itself removed.

    Returns every row with its updated ``text``, the original ``n_lines`` and ``n_removed``,
    replacing any columns of those names. A null text stays null and has no lines. Lines are never
    truncated. Rows with the same id and text are one document and get the same result; different
    texts with the same id are ordered by hash. Empty input returns an empty result.
    """
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    lines_to_keep = _find_lines_to_keep(docs, max_edits, min_chars)
    joined = nest_row(docs, document_key()).join(lines_to_keep, "doc", "left")

    def filter_lines(lines: Column) -> Column:
        blank_numbers = transform(
            lines, lambda line, number: when(_trim_line(line) == "", number)
        )
        line_numbers = concat(
            coalesce("numbers", array()), array_compact(blank_numbers)
        )
        retained_lines = transform(
            sort_array(line_numbers), lambda number: lines[number]
        )
        return struct(size(lines).alias("n_lines"), retained_lines.alias("staying"))

    lines = coalesce(split("row.text", "\n"), array())
    n_lines = col("rewritten.n_lines")
    retained_lines = col("rewritten.staying")
    return unnest_row(
        joined.withColumn("rewritten", let(lines, filter_lines)),
        text=when(n_lines > 0, array_join(retained_lines, "\n")),
        n_lines=n_lines,
        n_removed=n_lines - size(retained_lines),
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


@stored_step
def _find_lines_to_keep(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return, per ``doc``, the ``numbers`` of the lines that do not duplicate an earlier line.

    Exact duplicates are removed by partial aggregation and never joined back, so a line that
    appears in every document shuffles only one row per task.
    """
    line = col("line")
    half_variants = _block_variants(lit(0), line, 2)["variant"]
    lines = (
        docs.select(document_key(), "text")
        .select("doc", posexplode(transform(split("text", "\n"), _trim_line)))
        .toDF("doc", "number", "line")
        .filter(line != "")
        .select(
            digest(line).alias("digest"),
            struct("doc", "number").alias("place"),
            when(
                lit(max_edits > 0) & (F.length(line) >= min_chars), half_variants
            ).alias("halves"),
        )
    )
    agg_exprs = [F.min("place").alias("place"), first("halves").alias("halves")]
    unique_lines = store(lines.groupBy("digest").agg(*agg_exprs).drop("digest"))
    lines_to_keep = _collect_line_numbers(unique_lines, "numbers")
    if max_edits == 0:
        return lines_to_keep
    near_duplicates = _collect_line_numbers(
        _find_near_duplicate_lines(store(_find_candidate_lines(docs, unique_lines))),
        "edited",
    )
    line_numbers = array_except("numbers", coalesce("edited", array()))
    return lines_to_keep.join(near_duplicates, "doc", "left").select(
        "doc", line_numbers.alias("numbers")
    )


def _collect_line_numbers(lines: DataFrame, output_col: str) -> DataFrame:
    return lines.groupBy("place.doc").agg(collect_set("place.number").alias(output_col))


def _find_candidate_lines(docs: DataFrame, unique_lines: DataFrame) -> DataFrame:
    """Return ``place`` and ``line`` for distinct lines that share a half with another line."""
    shared_halves = _filter_shared_variants(
        unique_lines.select("place", explode("halves").alias("variant"))
    )
    texts = docs.select(document_key(), "text").join(
        _collect_line_numbers(shared_halves, "numbers"), "doc"
    )

    def extract_candidates(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda number: struct(
                struct("doc", number.alias("number")).alias("place"),
                _trim_line(lines[number]).alias("line"),
            ),
        )

    return texts.dropDuplicates(["doc"]).select(
        inline(let(split("text", "\n"), extract_candidates))
    )


def _find_near_duplicate_lines(candidates: DataFrame) -> DataFrame:
    """Return the position (``place``) of each candidate that is one edit from an earlier one."""
    span = col("stretch")
    variants = _refine_variants(candidates).select(
        "place", explode(_character_variants(col("variant"), span)).alias("variant")
    )
    earliest_if_shared = when(count("*") > 1, F.min("place")).alias("earlier")
    earliest = store(variants.groupBy("variant").agg(earliest_if_shared).dropna())
    pairs = lookup_join(variants, earliest, "variant").filter(
        col("earlier") < col("place")
    )
    pairs = pairs.select("place", "earlier").distinct()
    return (
        pairs.join(candidates.toDF("earlier", "earlier_line"), "earlier")
        .join(candidates, "place")
        .filter(_is_one_edit_apart(col("line"), col("earlier_line")))
        .select("place")
    )


def _is_one_edit_apart(left: Column, right: Column) -> Column:
    """Check two distinct lines for edit distance 1 by comparing what follows the first mismatch.

    Spark's ``levenshtein`` takes quadratic time on long lines, even when it is given a threshold.
    """
    max_length = greatest(F.length(left), F.length(right))
    prefix_length = binary_search_last(
        max_length, lambda n: F.left(left, n) == F.left(right, n)
    )
    suffixes_match = let(
        max_length - prefix_length - 1, lambda n: F.right(left, n) == F.right(right, n)
    )
    return (F.abs(F.length(left) - F.length(right)) <= 1) & suffixes_match


def _refine_variants(candidates: DataFrame) -> DataFrame:
    """Split long deleted spans (``stretch``) until all are short, keeping only shared variants.

    An insertion makes a span one character longer, so spans one character over the limit also count
    as short. This lets them match spans that are no longer being split.
    """
    is_long = F.length("stretch") > _MAX_SHORT_SPAN
    is_short = F.length("stretch") <= _MAX_SHORT_SPAN + 1
    variants = candidates.select("place", lit(0).cast("long").alias("variant"), "line")
    variants = variants.withColumnRenamed("line", "stretch")
    short_spans = variants.filter(is_short)
    while not (long_spans := variants.filter(is_long)).isEmpty():
        blocks = _block_variants(col("variant"), col("stretch"), _BLOCKS)
        variants = store(
            _filter_shared_variants(long_spans.select("place", inline(blocks)))
        )
        short_spans = short_spans.unionByName(variants.filter(is_short))
    return short_spans


def _filter_shared_variants(variants: DataFrame) -> DataFrame:
    shared_variants = (
        variants.groupBy("variant").count().filter(col("count") > 1).select("variant")
    )
    return lookup_join(variants, store(shared_variants), "variant", "semi")


def _make_variant_builder(
    parent_hash: Column, text: Column
) -> Callable[[Column, Column], Column]:
    """Return a function that builds the variant of ``text`` with ``[start, end)`` deleted."""

    def delete_span(start: Column, end: Column) -> Column:
        return struct(
            xxhash64(parent_hash, F.left(text, start), substr(text, end + 1)).alias(
                "variant"
            ),
            substr(text, start + 1, end - start).alias("stretch"),
        )

    return delete_span


def _block_variants(parent_hash: Column, text: Column, n_blocks: int) -> Column:
    """Generate variants by deleting each of ``n_blocks`` blocks in turn.

    Blocks after the deleted one are aligned to the end of the text. The text is split using both
    its own block width and that of a text one character shorter.
    """
    delete_span = _make_variant_builder(parent_hash, text)

    def build_variants(length: Column) -> Column:
        def delete_each_block(width: Column) -> Column:
            return transform(
                lit(list(range(n_blocks))),
                lambda block: delete_span(
                    block * width, length - (n_blocks - 1 - block) * width
                ),
            )

        widths = array(*[((length - delta) / n_blocks).cast("int") for delta in (0, 1)])
        return flatten(transform(array_distinct(widths), delete_each_block))

    return let(F.length(text), build_variants)


def _character_variants(parent_hash: Column, text: Column) -> Column:
    """Generate a variant for each single-character deletion and each possible insertion point."""
    delete_span = _make_variant_builder(parent_hash, text)
    return transform(
        sequence(lit(0), 2 * F.length(text)),
        lambda i: delete_span(shiftright(i, 1), shiftright(i + 1, 1))["variant"],
    )
