"""Temperature mixing: flatten the token distribution over sources, and sample documents to match.

A source with share ``p`` of the tokens gets a weight proportional to ``p ** exponent``: 1 keeps the
original distribution, and 0 weights all sources equally. Its documents are hashed into blocks, and
each epoch iterates over the blocks in a new random order until the source's budget is exhausted.

Only built-in functions are used. A source of ``n`` documents has ``sqrt(n)`` blocks, so the running
totals over its blocks and within its last block use small windows, even with heavy source skew.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    to_json,
    try_divide,
)

from cohortflow.functions.draws import hash_random_bits, hash_uniform
from cohortflow.llm.corpus import (
    SEED,
    WORD_PATTERN,
    document_key,
    store,
    stored_step,
    unnest_row,
    nest_row,
)
from cohortflow.operators.joins import lookup_join

# Each Spark job evaluates every midpoint reachable in this many bisection steps.
_BISECTION_STEPS_PER_JOB = 7
_BISECTION_JOBS = 3


@dataclass(frozen=True)
class MixtureConfig:
    """Target distribution and token budget for the mixed corpus.

    The exponent is lowered from 1 until the weights' normalized entropy reaches ``target_entropy``,
    or until a source would be repeated more than ``max_epochs`` times. The mixture contains
    ``token_budget`` tokens if set, and otherwise ``budget_share`` of the corpus.

    With ``min_fill`` below 1, flattening continues as long as that fraction of the budget can be
    filled within ``max_epochs``. The mixture then uses as much of the budget as its weights allow.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget_share: float = 1.0
    token_budget: int | None = None
    seed: int = SEED
    min_fill: float = 1.0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must be from 0 to 1")
        if not 0 < self.min_fill <= 1:
            raise ValueError("min_fill must be above 0 and at most 1")
        limits = (self.max_epochs, self.budget_share, self.token_budget)
        if any(limit is not None and limit <= 0 for limit in limits):
            raise ValueError("max_epochs and the budget must be positive")


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Sample ``docs`` by ``source``, returning each row once per epoch in which it is sampled.

    ``tokens`` is a document's token count, by default its word count plus an end-of-text token.
    Sampling from a source stops at the first document that would exceed its budget. Four columns
    are added or replaced: a 0-based ``epoch``, ``source_weight``, ``exponent`` and
    ``mix_position``, a sort key from 0 to 1 that keeps blocks together and interleaves the sources
    evenly.

    Null is treated as a regular source. Every document counts as at least one token, even with a
    null or empty text, and is never truncated. Sampling hashes the nullable id and the text, so it
    is independent of partitioning. Duplicate rows all count towards the budget and are sampled
    together. Empty input returns an empty result.
    """
    if tokens is None:
        tokens = regexp_count("text", lit(WORD_PATTERN)) + 1
    stratum = to_json(struct("source")).alias("stratum")
    sample_hash = hash_random_bits(mixture.seed, "mix", document_key()).alias("draw")
    sizes = docs.select(
        stratum, sample_hash, greatest(tokens.cast("long"), lit(1)).alias("tokens")
    )
    docs_with_plan = lookup_join(
        nest_row(docs, stratum, sample_hash),
        _build_sampling_plan(sizes, mixture),
        "stratum",
    )

    block_position = _shuffle_position(mixture, col("last_epoch"))
    in_last_epoch = (block_position < col("stop_slot")) | (
        (block_position == col("stop_slot")) & (col("draw") < col("stop_draw"))
    )
    epochs = docs_with_plan.withColumn("epoch", explode(sequence(lit(0), "last_epoch")))
    sampled = epochs.filter((col("epoch") < col("last_epoch")) | in_last_epoch)
    progress = col("epoch") + _shuffle_position(mixture, col("epoch"))
    return unnest_row(
        sampled,
        epoch=col("epoch"),
        source_weight=col("weight"),
        exponent=col("exponent"),
        mix_position=try_divide(progress, col("last_epoch") + col("stop_slot")),
    )


def _shuffle_position(mixture: MixtureConfig, epoch: Column) -> Column:
    """Return a document's block position, from 0 to 1, in its source's order for ``epoch``."""
    block = pmod("draw", "blocks")
    return hash_uniform(mixture.seed, "block", col("stratum"), epoch, block)


@stored_step
def _build_sampling_plan(sizes: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute each source's weight, last epoch, and the cutoff block and document in that epoch."""
    sizes = store(sizes)
    sources = store(
        sizes.groupBy("stratum").agg(F.sum("tokens").alias("size"), count("*"))
    )
    quotas = _compute_quotas(sources.toDF("stratum", "size", "documents"), mixture)
    block_position = _shuffle_position(mixture, col("last_epoch"))
    block_cutoffs = store(
        _add_budget_cutoff(
            lookup_join(sizes, quotas, "stratum"), quotas, "stop_slot", block_position
        )
    )
    last_block = lookup_join(sizes, block_cutoffs, "stratum").filter(
        block_position == col("stop_slot")
    )
    return _add_budget_cutoff(last_block, block_cutoffs, "stop_draw", col("draw"))


def _add_budget_cutoff(
    sizes: DataFrame, plan: DataFrame, cutoff_col: str, sort_key: Column
) -> DataFrame:
    """Add to ``plan`` the first ``sort_key`` at which the token budget (``left``) is exceeded."""
    totals = sizes.groupBy(*plan.columns, sort_key.alias(cutoff_col)).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("stratum").orderBy(cutoff_col)
    ) - col("tokens")
    totals = totals.withColumn("left", col("left") - preceding_tokens)
    return totals.filter((col("left") >= 0) & (col("left") < col("tokens"))).drop(
        "tokens"
    )


def _compute_quotas(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    total_tokens = sources.agg(F.sum("size")).first()[0] or 0
    budget = mixture.token_budget or math.floor(mixture.budget_share * total_tokens)
    exponent, norm = 1.0, 1.0
    if total_tokens:
        best = _bisect_exponent(
            sources, mixture, math.floor(mixture.min_fill * budget), total_tokens
        )
        exponent, norm = best.exponent, best.norm
        budget = round(min(budget, mixture.max_epochs * norm / best.steepest))
    weight = F.pow("size", exponent) / norm
    quota = F.round(weight * budget).cast("long")
    return sources.select(
        "stratum",
        lit(exponent).alias("exponent"),
        weight.alias("weight"),
        ceil(sqrt("documents")).alias("blocks"),
        call_function("div", quota, col("size")).cast("int").alias("last_epoch"),
        (quota % col("size")).alias("left"),
    )


def _bisect_exponent(
    sources: DataFrame, mixture: MixtureConfig, budget: int, total_tokens: int
) -> Row:
    """Return the trial with the smallest exponent that satisfies the entropy and epoch limits.

    Entropy and repetition both decrease as the exponent increases. Sources are not collected to the
    driver, since a web crawl may have one per host.
    """
    if budget > mixture.max_epochs * total_tokens:
        raise ValueError(
            f"{total_tokens} tokens cannot fill {budget} in {mixture.max_epochs} epochs"
        )

    def is_within_limits(trial: Row) -> bool:
        entropy = math.log(trial.norm) - trial.exponent * trial.log_moment / trial.norm
        return (
            entropy <= mixture.target_entropy * math.log(trial.sources) + 1e-12
            and budget * trial.steepest / trial.norm <= mixture.max_epochs
        )

    low, high, steps = 0.0, 1.0, 2**_BISECTION_STEPS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        trials = _evaluate_exponents(
            sources, [low + (high - low) * step / steps for step in range(steps + 1)]
        )
        best = next(filter(is_within_limits, trials), trials[-1])
        if best.exponent == low:
            break
        low, high = best.exponent - (high - low) / steps, best.exponent
    return best


def _evaluate_exponents(sources: DataFrame, exponents: list[float]) -> list[Row]:
    raw_weight = F.pow("size", "exponent")
    trials = sources.select("size", explode(lit(exponents)).alias("exponent"))
    stats = trials.groupBy("exponent").agg(
        count("*").alias("sources"),
        F.sum(raw_weight).alias("norm"),
        F.sum(raw_weight * log("size")).alias("log_moment"),
        F.max(raw_weight / col("size")).alias("steepest"),
    )
    return sorted(stats.collect())
