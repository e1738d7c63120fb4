"""Fast token ids of whole texts from a ``tokenizers`` vocabulary file.

The library spends most of its time on words that it has seen before.
:class:`WordCachedTokenizer` gives exactly the library's ids but asks it only
once per distinct word: a text is cut at single spaces and line ends, where the
supported tokenizers always start a new piece, and each word's ids are kept.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import unicodedata

# White space that can belong to one longer piece: beside a line's end, or on
# both sides of a space.  Each case starts with its plain character, for which a
# search can skip ahead.
_SPACE_RUN = re.compile(r" (?<=\s )\s|\n(?<=\s\n)|\n\s")
_CLOSING_MARKS = frozenset(".,;:!?")
_NOT_ONE_PIECE = "\0"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of vocabulary file ``name`` in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _CharacterForms(dict):
    """How the tokenizer's own normaliser and pre-tokeniser write one letter."""

    def __init__(self, pieces):
        super().__init__()
        self._pieces = pieces

    def __missing__(self, code_point: int) -> str:
        found = self._pieces(chr(code_point))
        self[code_point] = form = found[0] if len(found) == 1 else _NOT_ONE_PIECE
        return form


class WordCachedTokenizer:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    Works for vocabularies whose pre-tokeniser keeps runs of letters together
    and never joins a word to the one before it (byte-level and word-end BPE).
    Strings of special tokens inside a text count as ordinary text.  At most
    ``cache_words`` words are remembered, so memory stays bounded.
    """

    def __init__(self, path: str, cache_words: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._library.encode_special_tokens = True
        self._model = self._library.model
        self._forms = _CharacterForms(self._pieces)
        self._space = self._pieces(" a")[0].removesuffix(self._pieces("a")[0])
        self._line_end = self._library_ids("\n")
        self._cache: dict[str, bytes] = {}
        self._cache_words = cache_words

    def _pieces(self, text: str) -> list[str]:
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        return [piece for piece, _ in self._library.pre_tokenizer.pre_tokenize_str(text)]

    def _piece_ids(self, piece: str) -> bytes:
        ids = [token.id for token in self._model.tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _library_ids(self, text: str) -> bytes:
        return b"".join(map(self._piece_ids, self._pieces(text)))

    def _word_ids(self, word: str, space: str = " ") -> bytes:
        """Ids of ``word``, with the space before it if there is one."""
        letters = word[:-1] if word[-1:] in _CLOSING_MARKS else word
        if letters.isalpha() and unicodedata.is_normalized("NFC", letters):
            piece = (space and self._space) + letters.translate(self._forms)
            if _NOT_ONE_PIECE not in piece:
                ids = self._piece_ids(piece)
                return ids if letters is word else ids + self._remember("\0" + word[-1], word[-1], "")
        return self._library_ids(space + word)

    def _remember(self, key: str, word: str, space: str) -> bytes:
        ids = self._cache.get(key)
        if ids is None:
            ids = self._word_ids(word, space)
            if len(self._cache) < self._cache_words:
                self._cache[key] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; null and empty texts have none."""
        if not text:
            return b""
        if _SPACE_RUN.search(text):
            return self._library_ids(text)
        return self._line_end.join(map(self._line_ids, text.split("\n")))

    def _line_ids(self, line: str) -> bytes:
        first, *words = line.split(" ")
        start = self._remember("\0" + first, first, "")
        try:
            return start + b"".join(map(self._cache.get, words))
        except TypeError:  # a word that is not remembered has no ids yet
            return start + b"".join([self._remember(word, word, " ") for word in words])


@functools.cache
def shared_tokenizer(path: str) -> WordCachedTokenizer:
    """The tokenizer of ``path``, kept with its words for all tasks of a process."""
    return WordCachedTokenizer(path)
