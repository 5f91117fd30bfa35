"""Pack documents into training sequences of balanced attention cost.

Documents are cut into pieces no longer than a sequence.  Within a group of
documents, pieces go in descending length to the sequence of lowest cost that
still has room; cost is linear in a piece's tokens (feed-forward layers) plus
quadratic (attention within the piece).  What fits nowhere is cut to fill the
gaps.  Groups are consecutive documents of a partition, so packing needs no
shuffle and its memory is bounded by the group.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's one special token, which the rank file does not list.  Texts are split at it before anything else.
MARK, MARK_ID = "<|endoftext|>", 50256
#: Blanks that are not the single one before a word.
ODD_BLANK = re.compile(r" (?:\s|\Z)")


class Encoder:
    """Token ids of whole texts as little-endian 32-bit bytes.

    The tokenizer never merges across a blank that precedes a word, so words
    are encoded once each and looked up after that.
    """

    def __init__(self, ranks: bytes, words: int = 200_000):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.plain = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.words, self.known = words, {}

    def _bytes(self, text: str) -> bytes:
        return np.array(self.plain.encode_ordinary(text), dtype="<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if MARK in text:
            return np.array([MARK_ID], dtype="<u4").tobytes().join(map(self, text.split(MARK)))
        if ODD_BLANK.search(text):
            return self._bytes(text)
        if len(self.known) > self.words:
            self.known = {}
        known, out = self.known, []
        for i, word in enumerate(text.split(" ")):
            word = f" {word}" if i else word
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._bytes(word)
            out.append(ids)
        return b"".join(out)


def room_for(tokens: int, capacity: int) -> list[int]:
    """Lengths of the sequences that hold exactly ``tokens``.

    After the full ones come powers of two, which need no padding.
    """
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def balance(lengths: list[int], capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover every token once and fill every sequence."""
    pieces, full = [], []
    for doc, n in enumerate(lengths):
        cuts = n // capacity
        full += [(doc, i * capacity) for i in range(cuts)]
        if n % capacity:
            pieces.append((n % capacity, doc, cuts * capacity))
    out = [(doc, start, capacity, i, 0) for i, (doc, start) in enumerate(full)]
    size = np.array(room_for(sum(p[0] for p in pieces), capacity), dtype="int64")
    left, cost = size.copy(), np.zeros(len(size))
    pieces.sort(key=lambda p: -p[0])
    for length, doc, start in pieces:
        while length:
            fits = np.flatnonzero(left >= length)
            if len(fits):
                at, n = fits[np.argmin(cost[fits])], length
            else:
                at = int(np.argmax(left))
                n = int(left[at])
            out.append((doc, start, n, len(full) + int(at), int(size[at] - left[at])))
            left[at] -= n
            cost[at] += linear * n + quadratic * n * n
            start, length = start + n, length - n
    return out


def pack(docs: DataFrame, key: str, text: str, ranks: bytes, end: int, capacity: int = 2048,
         linear: float = 1.0, quadratic: float = 1 / 2048, group: int = 1_000_000) -> DataFrame:
    """One row per piece: the key, ``start`` and ``length`` in the document's tokens, ``tokens`` (the ids as
    little-endian 32-bit bytes), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.

    ``ranks`` is the content of a byte-pair rank file; ``end`` closes every document.  A null or empty text is a
    document of that one id.  Other columns are ignored; repeated rows are packed each on their own.  ``group`` is the
    number of characters packed together; a longer document is a group of its own.
    """
    parts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = docs.schema[key].dataType.simpleString()

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
        encode: Callable[[str], bytes] = Encoder(ranks)
        close = np.array([end], dtype="<u4").tobytes()
        keys, ids, held = [], [], 0
        for batch in batches:
            # One text at a time leaves Arrow's memory, so only the ids of a group are held.
            for k, t in zip(*batch.columns):
                t = t.as_py()
                keys.append(k)
                ids.append(encode(t) + close)
                held += len(t)
                if held >= group:
                    yield pa.array(keys, keys[0].type), ids
                    keys, ids, held = [], [], 0
        if keys:
            yield pa.array(keys, keys[0].type), ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for keys, ids in groups(batches):
            pieces = balance([len(b) // 4 for b in ids], capacity, linear, quadratic)
            doc, start, length, sequence, offset = (list(c) for c in zip(*pieces))
            tokens = [ids[d][4 * s:4 * (s + n)] for d, s, n in zip(doc, start, length)]
            yield pa.RecordBatch.from_pydict({
                "key": keys.take(pa.array(doc)), "start": start, "length": length, "tokens": tokens,
                "doc_tokens": [len(ids[d]) // 4 for d in doc], "sequence_id": [first + q for q in sequence], "offset": offset})
            first += 1 + max(sequence)

    schema = f"key {kind}, start bigint, length bigint, tokens binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return parts.mapInArrow(run, schema).withColumnRenamed("key", key)
