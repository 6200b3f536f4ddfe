"""Token ids in compressed shards that can be searched without unpacking them.

A shard is a wavelet matrix: one bit-plane per bit of the token ids, each plane
ordered by the planes above it. Ranks over the planes answer which token stands
at a place, how often a token occurs and where, from the one compressed blob.

Spark tokenizes in ascending document order and stores each shard as a row of a
Parquet table, so shards are committed whole and live in any store.
"""

from __future__ import annotations

import os
import sys
import types
import zlib
from array import array
from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.llm.text import whole_text

END_ID = 2
SHARD_TOKENS = 1 << 21
CACHED_WORDS = 1_500_000
BATCH_CHARS = 1_000_000
JOINED_WORDS = 200
# A text with words that tokenizers treat differently.
PROBE = "The  <b>QUICK</b>, brown fox's e-mail: a.b@c.de,\n12,5 % | naïve ÉCOLE's || don't. \u4f60\u597d U.S. x| (y)."
_BLOCK = 512


class WaveletMatrix:
    """A sequence of small non-negative integers as ranked bit-planes."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size = size
        self.planes = planes
        ones = [np.bitwise_count(np.pad(p, (0, -len(p) % (_BLOCK // 8))).reshape(-1, _BLOCK // 8)).sum(axis=1)
                for p in planes]
        self._ranks = [np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]) for counts in ones]
        self._zeros = [size - int(ranks[-1]) for ranks in self._ranks]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        size, planes = len(ids), []
        for bit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            ones = (ids & ids.dtype.type(1 << bit)).astype(bool)
            planes.append(np.packbits(ones))
            ids = np.concatenate([ids[~ones], ids[ones]]) if bit else ids
        return cls(size, planes)

    def to_bytes(self) -> bytes:
        header = np.array([self.size, len(self.planes)], dtype="<i8").tobytes()
        return zstandard.compress(header + b"".join(p.tobytes() for p in self.planes), 1)

    @classmethod
    def from_bytes(cls, blob: bytes) -> WaveletMatrix:
        data = zstandard.decompress(blob)
        size, count = (int(n) for n in np.frombuffer(data, dtype="<i8", count=2))
        planes = np.frombuffer(data, dtype=np.uint8, offset=16).reshape(count, -(-size // 8))
        return cls(size, list(planes))

    def _rank(self, level: int, at: int) -> int:
        """Number of ones of a plane before a place."""
        block, plane = at // _BLOCK, self.planes[level]
        part = plane[block * (_BLOCK // 8):at // 8]
        ones = int(self._ranks[level][block]) + int(np.bitwise_count(part).sum())
        return ones + (int(plane[at // 8]) >> (8 - at % 8)).bit_count() if at % 8 else ones

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for level, plane in enumerate(self.planes):
            one = int(plane[at // 8]) >> (7 - at % 8) & 1
            ones = self._rank(level, at)
            at = self._zeros[level] + ones if one else at - ones
            value = value << 1 | one
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the copies of ``value`` among the first ``end`` ids lie below the last plane."""
        start = 0
        if value < 0 or value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            before, until = self._rank(level, start), self._rank(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = self._zeros[level] + before, self._zeros[level] + until
            else:
                start, end = start - before, end - until
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs, or does so among the first ``end`` ids."""
        start, stop = self._range(value, self.size if end is None else end)
        return stop - start

    def find(self, value: int, number: int = 0) -> int:
        """The place of an occurrence of ``value``, counted from 0; -1 if there are fewer."""
        if not 0 <= number < self.count(value):
            return -1
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(value, middle + 1) > number else (middle + 1, high)
        return low

    def to_array(self) -> np.ndarray:
        """All ids in order, by undoing the planes from the last to the first."""
        ids = np.zeros(self.size, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.size).astype(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[:self._zeros[level]]
            above[ones] = ids[self._zeros[level]:] | ids.dtype.type(1 << (len(self.planes) - 1 - level))
            ids = above
        return ids


def _tokenizer(tokenizer_file: str) -> types.SimpleNamespace:
    """The tokenizer, and the ids of words seen so far, kept for later tasks of the same worker."""
    kept = sys.modules.setdefault("costlens_tokenizers", types.ModuleType("costlens_tokenizers"))
    if not hasattr(kept, "by_file"):
        kept.by_file = {}
    if tokenizer_file not in kept.by_file:
        # Spark already gives every core a task; threads of its own would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(tokenizer_file)
        found = types.SimpleNamespace(tokenizer=tokenizer, known={}, last=_last_tokens(tokenizer))
        # Words may be encoded alone if that makes no difference in a text with all kinds of them.
        whole = tokenizer.encode(PROBE, add_special_tokens=False).ids
        found.by_word = next(_by_word([PROBE], found)).tolist() == whole
        found.known.clear()
        kept.by_file[tokenizer_file] = found
    return kept.by_file[tokenizer_file]


def encode(texts: list[str], tokenizer_file: str) -> Iterator[np.ndarray]:
    """The token ids of each text, without special tokens.

    Tokenizers that lower letters, drop white space and never join text across it
    encode each word only once while it is remembered; others encode whole texts.
    """
    tokenizer = _tokenizer(tokenizer_file)
    if tokenizer.by_word:
        yield from _by_word(texts, tokenizer)
    else:
        for text in texts:
            yield np.array(tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def _by_word(texts: list[str], tokenizer: types.SimpleNamespace) -> Iterator[np.ndarray]:
    known = tokenizer.known
    for batch in _batches(texts):
        coded = [text.encode("utf-8", "replace") for text in batch]
        # The tokenizer lowers letters itself, but special tokens (<|...|>) are found before that.
        words = [(text if b"<|" in text else text.lower()).split() for text in coded]
        if len(known) > CACHED_WORDS:
            known.clear()
        new = set().union(*words).difference(known)
        if new:
            # A comma or full stop after an ASCII letter is a token of its own.
            stems = {word: word[:-1] for word in new if word[-1:] in (b",", b".") and word[-2:-1].isalpha()}
            plain = {stems.get(word, word) for word in new} | {b",", b"."}
            known.update(_word_ids(plain.difference(known), tokenizer.tokenizer, tokenizer.last))
            known.update((word, known[stem] + known[word[-1:]]) for word, stem in stems.items())
        for text in words:
            yield np.frombuffer(b"".join(map(known.__getitem__, text)), dtype=np.uint32)


def _last_tokens(tokenizer: object) -> np.ndarray:
    """For each token id whether it always ends a word (all are False if the vocabulary does not say so)."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    last = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    if suffix:
        last[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
    return last


def _word_ids(words: Collection[bytes], tokenizer: object, last: np.ndarray) -> Iterator[tuple[bytes, bytes]]:
    """The ids of each word. Words of letters only are encoded many at a time and parted after their last tokens."""
    alone = []
    letters = [word for word in words if word.decode().isalpha() or alone.append(word)]
    parts = [letters[at:at + JOINED_WORDS] for at in range(0, len(letters), JOINED_WORDS)]
    joined = [b" ".join(part).decode() for part in parts]
    for part, coded in zip(parts, tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
        ids = array("I", coded.ids).tobytes()
        ends = (4 * (np.flatnonzero(last[np.frombuffer(ids, dtype=np.uint32)]) + 1)).tolist()
        if len(ends) == len(part):
            yield from zip(part, map(ids.__getitem__, map(slice, [0, *ends], ends)))
        else:
            alone.extend(part)
    for word, coded in zip(alone, tokenizer.encode_batch_fast([word.decode() for word in alone], add_special_tokens=False)):
        yield word, array("I", coded.ids).tobytes()


def _batches(texts: list[str]) -> Iterator[list[str]]:
    """Texts in lists of about ``BATCH_CHARS`` characters, so that new words are encoded together."""
    batch, chars = [], 0
    for text in texts:
        batch.append(text)
        chars += len(text)
        if chars > BATCH_CHARS:
            yield batch
            batch, chars = [], 0
    if batch:
        yield batch


def write(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID,
          doc_id: str = "doc_id", text: str = "text", shard_tokens: int = SHARD_TOKENS) -> None:
    """Tokenize every whole text and write the shards in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a null or empty text is only that.
    Documents are not split: one longer than ``shard_tokens`` has its own shard.
    Null ids come first. Each row of the table is a shard: its place in the
    order, its documents with their numbers of tokens, and the wavelet matrix.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = TaskContext.get().partitionId() << 32
        ids: list[int] = []
        tokens: list[np.ndarray] = []
        size = 0

        def shard() -> pd.DataFrame:
            joined = np.concatenate(tokens)
            joined = joined.astype(np.uint16) if joined.max() < 1 << 16 else joined
            return pd.DataFrame({"shard": [place], "n_tokens": [len(joined)], "doc_ids": [ids],
                                 "lengths": [[len(t) for t in tokens]],
                                 "matrix": [WaveletMatrix.build(joined).to_bytes()]})

        for batch in batches:
            for key, coded in zip(batch["doc_id"].astype(object), encode(batch["text"].tolist(), tokenizer_file)):
                if tokens and size + len(coded) + 1 > shard_tokens:
                    yield shard()
                    place, ids, tokens, size = place + 1, [], [], 0
                ids.append(None if pd.isna(key) else key)
                tokens.append(np.append(coded, np.uint32(end_id)))
                size += len(tokens[-1])
        if tokens:
            yield shard()

    rows = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(
        shards, f"shard bigint, n_tokens bigint, doc_ids array<{kind}>, lengths array<bigint>, matrix binary"
    ).write.parquet(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of written shards: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` is the number of tokens before the document in the whole corpus;
    ``ids_crc32`` the checksum of its ids as little-endian 32-bit integers.
    """
    table = spark.read.parquet(folder)
    kind = table.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per shard of millions of tokens.
    starts = table.select("shard", (F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")).alias("before"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = WaveletMatrix.from_bytes(row.matrix).to_array().astype("<u4")
                ends = np.cumsum(row.lengths)
                sums = [zlib.crc32(ids[end - n:end]) for n, end in zip(row.lengths, ends)]
                yield pd.DataFrame({"shard": row.shard, "doc_id": row.doc_ids, "at": ends - row.lengths,
                                    "n_tokens": row.lengths, "ids_crc32": sums})

    found = table.select("shard", "doc_ids", "lengths", "matrix").mapInPandas(
        documents, f"shard bigint, doc_id {kind}, at bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(starts, "shard").select("doc_id", (F.col("before") + F.col("at")).alias("start"),
                                              "n_tokens", "ids_crc32")
