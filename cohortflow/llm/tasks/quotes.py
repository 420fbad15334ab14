"""Split messages into original and quoted text."""

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash

_QUOTE_PREFIX = re.compile(r"(?:[ \t]*>)*")
_PASSAGE_END = re.compile(r"[.!?]\s|\n\s*\n")
_WORD = re.compile(r"\w+")

# Attribution lines that email clients put before a quote, in English, German, French and Spanish.
_ATTRIBUTION = re.compile(
    r".{0,200}\b(wrote|writes|schrieb|a écrit|escribió)\b.{0,80}:\s*"
)

_PASSAGE_TYPE = pa.struct(
    {"level": pa.int32(), "passage": pa.int64(), "chars": pa.int64()}
)
MESSAGE_TYPE = pa.struct({"body": pa.string(), "passages": pa.list_(_PASSAGE_TYPE)})


def parse_messages(texts: pa.Array) -> pa.Array:
    """Parse messages into an unquoted ``body`` and hashed ``passages`` (level 0 if unquoted)."""
    return pa.array(
        [_parse_message(text or "") for text in texts.to_pylist()], MESSAGE_TYPE
    )


def _parse_message(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    body_blocks, passages = [], set()
    for level, lines in groupby(_parse_quote_levels(text), itemgetter(0)):
        block = "\n".join(line for _, line in lines).strip("\r\n")
        if level == 0 and block.strip():
            body_blocks.append(block)
        for passage in _extract_passages(block):
            passages.add(
                (
                    level,
                    xxhash.xxh3_64_intdigest(passage.encode()) - 2**63,
                    len(passage),
                )
            )
    return "\n".join(body_blocks), sorted(passages)


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return (quote level, content) per line, dropping attributions that precede a deeper quote."""
    lines, next_level = [], 0
    for line in reversed(text.split("\n")):
        prefix = _QUOTE_PREFIX.match(line)[0]
        level = prefix.count(">")
        content = line[len(prefix) :]
        if next_level <= level or not _ATTRIBUTION.fullmatch(content):
            lines.append((level, content))
        if line.strip():
            next_level = level
    return lines[::-1]


def _extract_passages(block: str) -> Iterator[str]:
    """Return each sentence and the full block, case-folded, without punctuation or line breaks."""
    sentences = [
        " ".join(_WORD.findall(part)) for part in _PASSAGE_END.split(block.casefold())
    ]
    return filter(None, [*sentences, " ".join(filter(None, sentences))])
