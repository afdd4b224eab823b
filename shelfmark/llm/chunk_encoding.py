"""Tokenising documents with chunks that they share encoded once.

A rolling hash of the text decides where chunks end, so copies of a passage are cut alike
wherever they stand. Documents are dealt out by the smallest hash at their chunk ends,
which brings those with common passages into the same task; there each chunk is encoded
once. A chunk may end within a word. The ids on both sides of such a join are repaired by
encoding the text around it anew, up to the white space on either side, from where on the
ids agree with those of the chunks whatever lies beyond.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.texts import map_texts, once_per_worker, read_documents
from shelfmark.llm.tokens import ID_TYPE, read_tokenizer, worker_encoder

# Characters that the rolling hash covers (a power of two), and a chunk's mean length.
WINDOW = 16
CHUNK_CHARS = 1024
# Memory for the chunks a worker keeps, about.
CHUNK_BYTES = 64_000_000
_FACTOR = 0x9E3779B97F4A7C15


def chunk_ends(text: str) -> tuple[list[int], int]:
    """Where the chunks of a text end, the last end being that of the text, and the
    smallest hash at such an end (of a text with one chunk: of its first characters)."""
    rolled = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    width, factor = 1, _FACTOR
    while width < WINDOW and width < len(rolled):
        # the hash of twice as many characters, from those of both halves
        rolled = rolled[width:] + rolled[:-width] * np.uint64(factor)
        factor = factor * factor & (1 << 64) - 1
        width *= 2
    spread = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    at = np.flatnonzero(spread >> np.uint64(32) & np.uint64(CHUNK_CHARS - 1) == 0)
    ends = (at + width).tolist()
    first = int((spread[at] if len(at) else spread[:1]).view(np.int64).min())
    return ends if ends and ends[-1] == len(text) else [*ends, len(text)], first


class ChunkEncoder:
    def __init__(self, definition: str):
        self.encoder = worker_encoder(definition)
        self._chunks: dict[str, tuple[str, bytes | None, str]] = {}
        self._bytes = 0
        tokenizer = self.encoder.tokenizer
        # this tokenizer decodes to its pieces, separated by spaces
        self._pieces = [tokenizer.id_to_token(k) for k in range(tokenizer.get_vocab_size())]

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self._pieces.__getitem__, ids))

    def _chunk(self, chunk: str) -> tuple[str, bytes | None, str]:
        """The ids of the whole words of a chunk, and what stands before and after them.
        Without white space the chunk is part of one word, and the ids are None."""
        found = self._chunks.get(chunk)
        if found is None:
            words = chunk.split()
            if words == [chunk]:
                return chunk, None, ""
            head = "" if chunk[0].isspace() else words.pop(0)
            tail = "" if chunk[-1].isspace() else words.pop()
            found = head, self.encoder.words(words), tail
            self._bytes += 2 * len(chunk) + len(found[1]) + 300
            if self._bytes > CHUNK_BYTES:
                self._chunks.clear()
                self._bytes = 0
            self._chunks[chunk] = found
        return found

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        lowered = text.lower()
        if len(lowered) != len(text) or not self.encoder.cuts_exactly(text, lowered):
            return self.encoder.whole(text)
        parts, joined, start = [], "", 0
        for end in chunk_ends(text)[0]:
            head, ids, tail = self._chunk(lowered[start:end])
            joined += head
            if ids is not None:
                parts += [self.encoder.words(joined.split()), ids]
                joined = tail
            start = end
        return b"".join([*parts, self.encoder.words(joined.split())])


def _dealt(documents: DataFrame) -> DataFrame:
    """Brings documents with common chunks together. Partitions that become too large,
    such as those of many copies, are split again by Spark."""
    def start():
        return lambda texts: [(chunk_ends(text)[1] if text else 0,) for text in texts]

    return map_texts(documents, start, "near bigint", ["doc_id", "text"]).hint(
        "rebalance", F.col("near"))


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded``: the token ids of each whole text and the text
    that they decode to. Null and empty texts have no ids."""
    return _encoded(documents, definition, "n_tokens bigint, ids array<int>, decoded string",
                    lambda ids, decoded: (len(ids), ids, decoded))


def _encoded(documents: DataFrame, definition: str, result: str, finish) -> DataFrame:
    def start():
        chunks = once_per_worker("chunks", definition, lambda: ChunkEncoder(definition))

        def encode(text):
            ids = np.frombuffer(chunks.encode(text), dtype=ID_TYPE).tolist()
            return finish(ids, chunks.decode(ids))

        return lambda texts: [encode(text) for text in texts]

    return map_texts(_dealt(documents), start, result)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    def digests(ids, decoded):
        return (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                sha256(decoded.encode("utf-8")).hexdigest())

    return _encoded(read_documents(spark, data_dir), read_tokenizer(),
                    "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests)
