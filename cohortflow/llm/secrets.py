"""Detect credentials in text and link their related components.

*Strong* matches are always reported. *Weak* matches, such as a username, a host, a short password
or 40 base64 characters, are harmless in isolation. They are reported only when an interval join
finds a complementary match nearby in the same scope. Only built-in Spark functions are used, and
match offsets are shuffled instead of text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from cohortflow.llm.corpus import document_key, store
from cohortflow.llm.expressions import let

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds leftmost non-overlapping matches of the Java regex ``pattern``.

    Matches are then filtered by the ``confirm`` regex. ``needs`` is an optional prefilter: a text
    containing none of its substrings cannot match and is skipped.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    confirm: str = ""
    needs: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_ASSIGNMENT_OPERATORS = (":", "=")

# Always reported: secret assignments, cloud access key ids and long hex strings.
STRONG_RULES = (
    Rule(
        "assign",
        SECRET,
        f"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}({_VALUE_CHAR_PATTERN}+)",
        strong=True,
        confirm=f"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{8}}",
        needs=_ASSIGNMENT_OPERATORS,
    ),
    Rule("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}", strong=True, needs=("AKIA",)),
    Rule("hex", SECRET, "[0-9a-f]{32,}", strong=True),
)

# Reported only when a complementary match is nearby.
WEAK_RULES = (
    Rule(
        "account",
        IDENTIFIER,
        rf"(?i)(user(_?name|_?id)?|login|account|client_?id|key_?id){_ASSIGNMENT_PATTERN}[\w.@+-]{{2,}}",
        needs=_ASSIGNMENT_OPERATORS,
    ),
    Rule(
        "short_secret",
        SECRET,
        f"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{3,7}}(?!{_VALUE_CHAR_PATTERN})"
        f"|(pwd|passphrase){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{3,}}",
        needs=_ASSIGNMENT_OPERATORS,
    ),
    Rule(
        "bare_key",
        SECRET,
        "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])",
        confirm="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9+/])",
    ),
    Rule(
        "url", ENDPOINT, r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]*[\w/]""", needs=("://",)
    ),
    Rule(
        "host",
        ENDPOINT,
        rf"(?i)(host(_?name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]*+(?!://)(?<=\w)(:\d{{2,5}})?",
        needs=_ASSIGNMENT_OPERATORS,
    ),
    Rule(
        "address", ENDPOINT, r"\d(?<![\w.]\d)\d{0,2}(\.\d{1,3}){3}(:\d{2,5})?(?!\.?\w)"
    ),
)

# A scope ends at a blank line, an INI section header or a YAML document separator.
_SCOPE_END = Rule(
    "scope_end", "", r"\n(?=[\x20\t\r]*\n|\[[^\]\n]{1,80}\]\r?\n|---\r?\n)"
)


def find_secrets(
    docs: DataFrame, reach: int = 256, rules: Sequence[Rule] = STRONG_RULES + WEAK_RULES
) -> DataFrame:
    """Return one row per strong match and per weak match that has a complementary match.

    Two matches are complementary if one is a secret and the other an identifier or endpoint, and
    they share a scope, do not overlap and are at most ``reach`` characters apart.

    Returns ``doc_id``, ``text_hash``, ``kind``, ``role``, ``strong``, ``start`` and ``end``
    (0-based code point offsets, end exclusive), and the ``partner_start`` of the nearest
    complement, if any. Secret values are not included in the output.

    Texts are scanned in full; null and empty texts have no matches. Rows with the same id and text
    are deduplicated, and ``text_hash`` distinguishes different texts with the same or a null id.
    Ties between complements are broken by position. Other columns are ignored. Empty input produces
    an empty result.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    matches = store(_extract_scoped_matches(docs, rules))
    joined = matches.join(
        _join_nearest_complements(matches, reach), ["doc", "kind", "start"], "left"
    )
    return joined.filter(col("strong") | col("partner_start").isNotNull()).select(
        "doc.*", "kind", "role", "strong", "start", "end", "partner_start"
    )


def _extract_scoped_matches(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    matches = concat(
        *[_find_rule_matches(col("text"), rule) for rule in [*rules, _SCOPE_END]]
    )
    rule_window = Window.partitionBy("doc", "kind").orderBy("number")
    doc_window = Window.partitionBy("doc").orderBy("start")
    is_scope_end = col("kind") == _SCOPE_END.kind
    return (
        docs.select(document_key(), "text")
        .select("doc", inline(matches))
        .distinct()
        .withColumn("end", F.sum("advance").over(rule_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(is_scope_end).over(doc_window))
        .filter(col("confirmed") & ~is_scope_end)
        .select("doc", "scope", "kind", "role", "strong", "start", "end")
    )


def _find_rule_matches(text: Column, rule: Rule) -> Column:
    """Return all matches, each with its end offset relative to the previous end (``advance``).

    Spark does not expose match offsets, so they are derived from match and gap lengths.
    """

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        return transform(
            matches,
            lambda match, index: struct(
                lit(rule.kind).alias("kind"),
                lit(rule.role).alias("role"),
                lit(rule.strong).alias("strong"),
                index.alias("number"),
                length(match).alias("length"),
                (length(gaps[index]) + length(match)).alias("advance"),
                match.rlike(rule.confirm).alias("confirmed"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, rule.pattern))
        return let(gaps, lambda bound_gaps: build_match_structs(matches, bound_gaps))

    may_match = lit(not rule.needs)
    for substring in rule.needs:
        may_match |= text.contains(substring)
    matches = regexp_extract_all(text, lit(rule.pattern), 0)
    return coalesce(when(may_match, let(matches, locate_matches)), array())


def _join_nearest_complements(matches: DataFrame, reach: int) -> DataFrame:
    """Find each match's nearest complement with a bucketed interval join.

    This runs as an equi-join on cells of ``reach`` characters. Matches of the same kind do not
    overlap, so the number of matches per cell is bounded for any text.
    """

    def explode_cells(margin: int) -> Column:
        first = (col("start") - margin) / reach
        last = (col("end") + margin) / reach
        return explode(sequence(floor(first), floor(last))).alias("cell")

    is_secret = col("role") == SECRET
    probes = matches.select("*", (~is_secret).alias("secret"), explode_cells(reach))
    candidates = matches.select(
        "doc",
        "scope",
        struct("start", "end").alias("other"),
        is_secret.alias("secret"),
        explode_cells(0),
    )
    gap = greatest(col("other.start") - col("end"), col("start") - col("other.end"))
    return (
        probes.join(candidates, ["doc", "scope", "cell", "secret"])
        .filter(gap.between(0, reach))
        .groupBy("doc", "kind", "start")
        .agg(F.min(struct(gap, "other.start"))["start"].alias("partner_start"))
    )
