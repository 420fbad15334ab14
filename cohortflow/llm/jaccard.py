"""An exact Jaccard self-join on word shingles using PartEnum (Arasu, Ganti and Kaushik, 2006).

Within a band of set sizes, similar sets differ in a bounded number of shingles. The hashed shingle
domain is split into parts and each part into three sub-parts; a set's signatures enumerate its
contents in every pair of sub-parts of a part. Similar sets differ by at most one shingle in some
part, and so share a signature.

1. Deduplicate identical texts.
2. Count signatures across the corpus. Each set keeps just enough of its rarest signatures to
   guarantee finding every match, which for most sets is none. Boilerplate therefore generates no
   candidates.
3. Compare each candidate with its *anchor*: the most central set that shares a signature with it.
   Sets similar to the anchor need one comparison each, however large the near-duplicate group.
4. Split each anchor's sets into two *clusters* (the ``circle`` column): those linked to the anchor
   and the rest. Each set probes every cluster it shares a signature with and is not already linked
   to, in tiles of bounded size. This finds all remaining edges and emits only those needed for
   connectivity.
5. Compute connected components to get the groups.

Shingles are compared by 64-bit hashes; nothing else is approximate.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortflow.functions.draws import hash_uniform
from cohortflow.llm.components import EDGE_SCHEMA, connected_components
from cohortflow.llm.corpus import (
    SEED,
    digest,
    document_key,
    store,
    store_narrow,
    stored_step,
    unnest_row,
    probe_tiles,
    nest_row,
)
from cohortflow.llm.tasks.partenum import SET_SCHEMA, PartEnum, SetTile, total_counts
from cohortflow.operators.joins import lookup_join

# Target block size for counting signatures, and the per-row overhead on top of the text.
_BLOCK_BYTES = 8 << 20
_ROW_BYTES = 64

# Per-set overhead, measured in shingles, which bounds the number of small sets in a tile.
_SET_WEIGHT = 256

_COUNTS_SCHEMA = "shard long, block long, counters array<int>, counts array<int>"


@stored_step
def similar_documents(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    tile_shingles: int = 1 << 18,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``width`` consecutive words, after lowercasing A to Z and splitting on ASCII
    whitespace. A shorter text is a single shingle. A null, empty or blank text has no shingles and
    matches nothing. Texts are never truncated.

    Returns for every row: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the smallest
    id in the connected component) and ``representative``, which is true for one document per group.
    Rows with null ids are included, but ``component_id`` is null only if all ids in the group are.
    Different texts with the same id are separate documents, ordered by hash, and duplicate rows get
    the same result. Other columns are ignored, and empty input returns an empty result.
    ``tile_shingles`` bounds task memory and has no effect on the result.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must be above 0 and at most 1, and width positive")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    keyed_docs = docs.select(
        document_key(), digest(col("text")).alias("digest"), "text"
    )
    first_doc = F.min(struct(col("doc.doc_id").isNull().alias("unnamed"), "doc")).alias(
        "first"
    )
    texts = keyed_docs.groupBy("digest").agg(first_doc, first("text").alias("text"))
    texts = texts.withColumns(
        {"node": monotonically_increasing_id(), "bytes": octet_length("text")}
    )
    texts = store(texts)
    sets = store(_build_signature_sets(texts, min_similarity, width))
    candidates = sets.where(col("signatures").isNotNull())
    roots = connected_components(
        _find_similarity_edges(candidates, min_similarity, tile_shingles)
    )

    nodes = texts.select("node", "digest", "first").join(
        sets.select("node", "size"), "node"
    )
    nodes = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    nodes = store_narrow(nodes)
    representatives = nodes.groupBy("root").agg(
        when(count("*") > 1, F.min("first")).alias("leader")
    )
    groups = lookup_join(nodes, store_narrow(representatives.dropna()), "root", "left")
    groups = groups.select(
        "digest", "size", coalesce("leader", "first")["doc"].alias("leader")
    )
    representative = when(col("size") > 0, col("leader")).otherwise(col("doc"))
    return lookup_join(keyed_docs.drop("text"), groups, "digest").select(
        "doc.*",
        col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        (representative == col("doc")).alias("representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep one row per :func:`similar_documents` group, with its columns unchanged."""
    groups = similar_documents(docs, threshold, width)
    representatives = groups.where("representative").select(
        struct("doc_id", "text_hash").alias("doc")
    )
    unique_docs = nest_row(docs, document_key()).dropDuplicates(["doc"])
    return unnest_row(unique_docs.join(representatives.distinct(), "doc", "semi"))


def _build_signature_sets(
    texts: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Build each text's shingle set and select its rarest shared signatures.

    There are as many signatures as words, so they are shuffled in arrays: each block of texts sends
    its local counts to shards and receives the corpus totals. A signature is sent at most once per
    block.
    """
    total_bytes = texts.agg(F.sum(col("bytes") + _ROW_BYTES)).first()[0] or 0
    n_blocks = max(
        math.ceil(total_bytes / _BLOCK_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    scheme = PartEnum(threshold, width, shards=n_blocks)

    def group_by_block():
        block = pmod("digest.low", lit(n_blocks)).alias("block")
        return texts.select(block, "node", "text").groupBy("block")

    counts = group_by_block().applyInArrow(
        lambda block: scheme.count_block(block), _COUNTS_SCHEMA
    )
    totals = (
        counts.groupBy("shard")
        .applyInArrow(total_counts, _COUNTS_SCHEMA)
        .groupBy("block")
    )
    return (
        group_by_block()
        .cogroup(totals)
        .applyInArrow(
            lambda block, corpus_counts: scheme.describe_block(block, corpus_counts),
            from_arrow_schema(SET_SCHEMA),
        )
    )


def _find_similarity_edges(
    sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Find enough edges between similar sets to give the same components as the full self-join."""
    assignments = store_narrow(_compare_with_anchors(sets, threshold))
    n_tiles = ceil(F.sum(col("size") + _SET_WEIGHT) / tile_shingles).alias("lanes")
    # Clusters sort by size first, so that the smaller of two probes the larger.
    cluster = struct(n_tiles, count("*").alias("sets"), "group").alias("circle")
    members = lookup_join(
        assignments, store_narrow(assignments.groupBy("group").agg(cluster)), "group"
    )
    tile_index = pmod(xxhash64("node"), "circle.lanes").alias("lane")
    known_root = when(col("group.linked"), col("group.anchor")).otherwise(col("node"))
    members = members.select("node", "circle", tile_index, known_root.alias("family"))

    tile = xxhash64("circle", "lane").alias("tile")
    shingles = sets.select("node", "shingles")
    build_df = members.select("node", "family", tile).join(shingles, "node")
    probe_df = (
        _build_tile_probes(sets, members).select("node", tile).join(shingles, "node")
    )
    edges = probe_tiles(
        build_df, probe_df, lambda rows: SetTile(rows, threshold), EDGE_SCHEMA
    )
    return edges.unionByName(members.select("node", col("family").alias("other")))


def _compare_with_anchors(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set a ``group``: its ``anchor`` and whether the two are similar (``linked``)."""
    tie_break = 1e-6 * hash_uniform(SEED, "anchor", col("node"))
    anchor_score = (col("centrality") + tie_break).alias("pull")
    signatures = sets.select("node", anchor_score, explode("signatures").alias("key"))
    best_per_signature = signatures.groupBy("key").agg(
        max_by("node", "pull").alias("anchor"), F.max("pull").alias("pull")
    )
    candidates = _join_by_signature(signatures.drop("pull"), best_per_signature)
    anchors = store_narrow(
        candidates.groupBy("node").agg(max_by("anchor", "pull").alias("anchor"))
    )

    anchor_shingles = sets.select(
        col("node").alias("anchor"), col("shingles").alias("central")
    )
    pairs = anchors.join(sets.select("node", "size", "shingles"), "node")
    intersection_size = size(array_intersect("shingles", "central")).cast("long")
    union_size = col("size") + size("central") - intersection_size
    is_similar = (
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    ).alias("linked")
    return lookup_join(pairs, anchor_shingles, "anchor").select(
        "node", "size", struct("anchor", is_similar).alias("group")
    )


def _build_tile_probes(sets: DataFrame, members: DataFrame) -> DataFrame:
    """List the tiles, as ``circle`` and ``lane``, that each ``node`` must probe for new edges."""
    signatures = sets.select("node", "signatures").join(members, "node")
    signatures = signatures.withColumn("key", explode("signatures")).drop("signatures")
    target_clusters = signatures.select("key", col("circle").alias("host")).distinct()
    is_same_cluster = col("host") == col("circle")
    last_tile_index = when(is_same_cluster, col("lane")).otherwise(
        col("host.lanes") - 1
    )
    return (
        _join_by_signature(signatures, target_clusters)
        .where(
            (col("host") > col("circle"))
            | is_same_cluster & ~col("circle.group.linked")
        )
        .select("node", col("host").alias("circle"), last_tile_index.alias("last_lane"))
        .distinct()
        .withColumn("lane", explode(sequence(lit(0).cast("long"), "last_lane")))
    )


def _join_by_signature(signatures: DataFrame, aggregated: DataFrame) -> DataFrame:
    """Join sets to a per-signature aggregate, which is never small enough to broadcast.

    Materializing the aggregate makes both sides plain shuffles, so Spark can split skewed keys.
    """
    return signatures.join(store_narrow(aggregated), "key")
