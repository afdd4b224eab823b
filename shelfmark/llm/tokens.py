"""Exact tokenizer ids of whole texts, with the ids of repeated words kept.

The tokenizer this module serves drops white space and never joins pieces across it, so
the ids of a text are those of its words, one after another. ``WordEncoder`` looks every
word up in a table and asks the tokenizer's BPE model only for words it has not seen.
Texts for which cutting at white space, or lower-casing first, could differ from what
the tokenizer does (unusual control characters, sequences that Unicode normalisation
composes) go to the tokenizer whole.
"""

from __future__ import annotations

import json
import os
import struct
from unicodedata import is_normalized

from shelfmark.llm.texts import once_per_worker

ID_TYPE = "<u4"
# Memory for the words a worker keeps, about. A full table is emptied and filled anew.
WORD_BYTES = 64_000_000
_ENTRY_BYTES = 220
# Characters that end a run of letters and form one piece with each other.
_TAIL = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# White space for Python, ordinary characters for the tokenizer.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's definition. ``path`` is its JSON file, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. It is read once, where
    the job is started; tasks get the text, so executors need no such file."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def load_tokenizer(definition: str):
    """The tokenizer without truncation and padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder(dict):
    """Maps a lower-case word to its ids, as little-endian 32-bit integers."""

    def __init__(self, definition: str, most_bytes: int = WORD_BYTES):
        super().__init__()
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = load_tokenizer(definition)
        self._model = self.tokenizer.model
        self._most_bytes, self._bytes = most_bytes, 0
        # matched in the text as it stands, before it is put into lower case
        self._special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        # the byte-level alphabet keeps printable bytes and renames the others in order
        alphabet = set(ByteLevel.alphabet())
        plain = [chr(b) if chr(b) in alphabet else None for b in range(256)]
        renamed = iter(sorted(c for c in alphabet if ord(c) > 255))
        self._letters = {b: c or next(renamed) for b, c in enumerate(plain)}

    def whole(self, text: str) -> bytes:
        """The ids of a text, straight from the tokenizer."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return _pack(ids)

    def __missing__(self, key: str) -> bytes:
        word = key
        core = word.rstrip(_TAIL)
        if not core.isalpha():
            ids = self.whole(word)
        elif core != word:
            ids = self[core] + self[word[len(core):]]
        else:
            if not word.isascii():
                word = word.encode("utf-8").decode("latin-1").translate(self._letters)
            ids = _pack([t.id for t in self._model.tokenize(word)])
        self._bytes += _ENTRY_BYTES + len(key) + len(ids)
        if self._bytes > self._most_bytes:
            self.clear()
            self._bytes = 0
        self[key] = ids
        return ids

    def cuts_exactly(self, text: str, lowered: str) -> bool:
        """Whether the ids of a text are those of its words in lower case. A special token
        counts only as it is written, so texts that hold one in any letter case are left
        to the tokenizer."""
        return not ("Σ" in text or any(c in text for c in _SEPARATORS)
                    or any(t in lowered for t in self._special)) and (
            is_normalized("NFC", text) and is_normalized("NFC", lowered))

    def words(self, words: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, words))

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null or empty one."""
        if not text:
            return b""
        lowered = text.lower()
        return self.words(lowered.split()) if self.cuts_exactly(text, lowered) else self.whole(text)


def worker_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker, with the words it has met in earlier tasks."""
    return once_per_worker("encoder", definition, lambda: WordEncoder(definition))
