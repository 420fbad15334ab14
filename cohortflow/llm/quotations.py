"""Reconstruct conversation threads from quoted text in email and forum messages.

Each message is split by quote level into normalised, hashed passages. A quoted passage is joined to
its source: the latest earlier message that contains it unquoted. A message's parent is the source
that contributes most to its outermost quote. The first reply continues its parent's conversation
and each later reply starts a new one, so every turn in a conversation replies to the previous turn.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    format_string,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from cohortflow.llm.corpus import store, store_narrow, stored_step
from cohortflow.llm.tasks.quotes import MESSAGE_TYPE, parse_messages
from cohortflow.operators.joins import lookup_join
from cohortflow.operators.ordering import add_row_numbers

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"


def link_quotations(messages: DataFrame) -> DataFrame:
    """Thread messages (``message_id``, ``sent_at``, ``role``, ``text``) by their quoted text.

    Returns one row per message: ``conversation_id``, 0-based ``turn``, ``message_id``, the
    ``parent_id`` it replies to, ``role``, and ``text`` without quotes or attribution lines. If the
    outermost quote has no match, the next level is used; if no level matches, the message starts a
    new conversation. Ties between equally quoted parents go to the later message.

    Messages are ordered by ``sent_at``, then id, role and text hash, with nulls first. Duplicate
    rows are dropped, but distinct rows with the same or a null id are kept. Null text is treated as
    empty, and long texts are not truncated. Other columns are ignored. Empty input produces an
    empty result.
    """
    parse_udf = arrow_udf(
        lambda texts: parse_messages(texts), from_arrow_type(MESSAGE_TYPE)
    )
    sort_key = struct(
        "sent_at", "message_id", "role", xxhash64("text").alias("text_hash")
    )
    deduplicated = messages.select(sort_key.alias("order"), "text").dropDuplicates(
        ["order"]
    )
    parsed = store(deduplicated.select("order", parse_udf("text").alias("parsed")))
    nodes = add_row_numbers(parsed, ["order"], "node").select(
        "node", "order.*", "parsed.*"
    )

    replies = store_narrow(_select_parents(_find_quote_sources(nodes)))
    parents = replies.groupBy("parent").agg(F.min("node").alias("first_reply"))
    parent_ids = nodes.select(
        col("node").alias("parent"), col("message_id").alias("parent_id")
    )
    parents = store_narrow(parents.join(parent_ids, "parent"))
    chains = _resolve_thread_roots(
        parents.select(col("first_reply").alias("node"), "parent")
    )
    return (
        nodes.join(chains, "node", "left")
        .join(lookup_join(replies, parents, "parent"), "node", "left")
        .select(
            coalesce("head", "node").alias("conversation_id"),
            coalesce("turn", lit(0)).alias("turn"),
            "message_id",
            "parent_id",
            "role",
            col("body").alias("text"),
        )
    )


def format_conversations(
    turns: DataFrame, template: str = CHAT_TEMPLATE, turns_per_row: int = 512
) -> DataFrame:
    """Render turns from :func:`link_quotations` with a ``template`` that takes role and text.

    Returns ``conversation_id``, ``part``, ``n_turns``, ``message_ids``, ``parent_id`` (the parent
    of the part's first turn) and ``text``. Conversations with more than ``turns_per_row`` turns are
    split into multiple parts. A null role is rendered as ``unknown``.
    """
    rendered = format_string(template, coalesce("role", lit("unknown")), "text")
    turn = struct("turn", "message_id", "parent_id", rendered.alias("text"))
    parts = turns.groupBy(
        "conversation_id", floor(col("turn") / turns_per_row).alias("part")
    )
    return parts.agg(sort_array(collect_list(turn)).alias("turns")).select(
        "conversation_id",
        "part",
        size("turns").alias("n_turns"),
        col("turns.message_id").alias("message_ids"),
        col("turns")[0]["parent_id"].alias("parent_id"),
        array_join("turns.text", "").alias("text"),
    )


def _find_quote_sources(nodes: DataFrame) -> DataFrame:
    """Find each quoted passage's latest earlier source (``writer``) with a two-stage as-of join.

    The ``n`` messages are bucketed into periods of ``sqrt(n)`` messages. Each quote is looked up
    within its own period, then against one aggregated row per earlier period. This keeps window
    partitions small even when a passage appears in every message.
    """
    period = floor(col("node") / (math.isqrt(nodes.count()) + 1)).alias("period")
    passages = nodes.select("node", period, inline("passages"))
    source = when(col("level") == 0, col("node"))
    preceding = (Window.unboundedPreceding, -1)

    in_period = (
        Window.partitionBy("passage", "period").orderBy("node").rangeBetween(*preceding)
    )
    quotes = passages.withColumn("recent", F.max(source).over(in_period)).where(
        col("level") > 0
    )
    prior_periods = (
        Window.partitionBy("passage").orderBy("period").rowsBetween(*preceding)
    )
    periods = passages.groupBy("passage", "period").agg(F.max(source).alias("older"))
    periods = periods.withColumn("older", F.max("older").over(prior_periods)).dropna()
    joined = quotes.join(periods, ["passage", "period"], "left")
    return joined.select(
        "node", "level", "chars", coalesce("recent", "older").alias("writer")
    )


def _select_parents(quotes: DataFrame) -> DataFrame:
    totals = (
        quotes.dropna()
        .groupBy("node", "level", "writer")
        .agg(F.sum("chars").alias("chars"))
    )
    best_source = F.max(struct(-col("level"), "chars", "writer"))
    return totals.groupBy("node").agg(best_source["writer"].alias("parent"))


@stored_step
def _resolve_thread_roots(links: DataFrame) -> DataFrame:
    """Find each linked ``node``'s root (``head``) and depth (``turn``) by pointer doubling."""
    depth = lit(1).cast("long").alias("turn")
    chains = links.select(
        "node", col("parent").alias("head"), depth, lit(True).alias("open")
    )
    while not (unresolved := chains.where("open")).isEmpty():
        ancestors = chains.toDF("head", "next_head", "next_turn", "next_open")
        updated = unresolved.join(ancestors, "head", "left").select(
            "node",
            coalesce("next_head", "head").alias("head"),
            (col("turn") + coalesce("next_turn", lit(0))).alias("turn"),
            coalesce("next_open", lit(False)).alias("open"),
        )
        chains = store_narrow(chains.where(~col("open")).unionByName(updated))
    return chains.drop("open")
