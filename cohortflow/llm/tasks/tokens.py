"""Encode text as token ids packed into little-endian unsigned 32-bit integers."""

from struct import pack

from tokenizers import Tokenizer

from cohortflow.llm.tasks.hashing import iter_text_chunks

ID_BYTES = 4

# Limits the word cache to about 150 MB per Python worker.
_WORD_CACHE_SIZE = 1_000_000

_PROBE_TEXT = (
    " One  two,\tTHREE.\r\n\nfour's 5 6.\x0b\x0c(seven), Éight... unbelievableness "
)


class Encoder:
    """Tokenizer wrapper, lazily loaded from its JSON ``definition`` on first use in a task.

    Many tokenizers fold case and split on whitespace and punctuation before anything else. If a
    probe shows that this one does, each distinct word is encoded once and cached, which is
    several times faster. Otherwise each text is encoded in full.
    """

    def __init__(self, definition: str, end_id: int):
        self._definition = definition
        self._end = _pack_ids([end_id])
        self._tokenizer: Tokenizer | None = None
        self._words: _WordIdCache | None = None

    def document(self, text: bytes) -> bytes:
        """Return the packed token ids of ``text``, followed by the end-of-document id."""
        if self._tokenizer is None:
            self._load()
        if self._words is None:
            return _encode_text(self._tokenizer, text) + self._end
        return b"".join([*map(self._words.of, iter_text_chunks(text)), self._end])

    def _load(self) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [_PROBE_TEXT, *[f"x{token}x. {token.upper()}" for token in added_tokens]]
        ).encode()
        cache = _WordIdCache(tokenizer)
        if cache.of(probe) == _encode_text(tokenizer, probe):
            self._words = cache


class _WordIdCache(dict):
    """Cache of packed token ids, keyed by word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model

    def of(self, text: bytes) -> bytes:
        if len(self) > _WORD_CACHE_SIZE:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(b".,")
        if stripped != word and stripped[-1:].isalpha():
            ids = self[stripped] + self[word[len(stripped) :]]
        elif not word.isalpha():
            ids = _encode_text(self._tokenizer, word)
        elif not word.islower():
            ids = self[word.lower()]
        else:
            ids = _pack_ids([token.id for token in self._model.tokenize(word.decode())])
        self[word] = ids
        return ids


def _encode_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
