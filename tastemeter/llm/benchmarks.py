"""Find benchmark items inside documents.

A similar passage must share five-word shingles with its item, so shared
shingles say where an item-sized window may lie.  Each such window gets a 64-bit
SimHash.  Two fingerprints within ``RADIUS`` bits differ by few bits in at least
one of eight blocks, so eight lookups find every item within the radius.  The
exact weighted-shingle similarity then decides.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemeter.llm.shared import joined, mixed

SHINGLE = 5
#: SimHash bits that may differ: 3.6 deviations above the mean at similarity 0.8.
RADIUS = 20
BLOCKS = 8
#: Ids of words that no item has start here, above those of the vocabulary.
UNKNOWN = 1 << 32
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode("utf-8", "replace").translate(_PLAIN).split() if isinstance(text, str) else []


def shingle_hashes(ids: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """One hash for each run of ``size`` word ids."""
    n = len(ids) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = mixed(ids[:n])
    for k in range(1, size):
        out = joined(out, ids[k:n + k])
    return out


def simhash(shingles: np.ndarray) -> int:
    """64 bits: the signs of the shingles' bits, summed over all shingles with repeats."""
    bits = np.unpackbits(shingles[:, None].view(np.uint8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(shingles)).tobytes(), "big")


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two shingle counts."""
    shared = sum(min(n, b[x]) for x, n in a.items() if x in b)
    return shared / (a.total() + b.total() - shared)


class ItemIndex:
    """Benchmark items by shingle and by SimHash block."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.items, places = [], defaultdict(set)
        self.near: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(BLOCKS)]
        self.short: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(SHINGLE)]
        flips = [x for x in range(256) if x.bit_count() <= RADIUS // BLOCKS]
        for item_id, text in items:
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)],
                           np.uint64)
            shingles = shingle_hashes(ids)
            if not len(shingles):
                if len(ids):
                    self.short[len(ids)][int(shingle_hashes(ids, len(ids))[0])].append(item_id)
                continue
            at, print_ = len(self.items), simhash(shingles)
            self.items.append((item_id, len(ids), print_, Counter(shingles.tolist())))
            for offset, x in enumerate(shingles.tolist()):
                places[x].add((offset, len(ids)))
            for b, value in enumerate(print_.to_bytes(BLOCKS, "big")):
                for flip in flips:
                    self.near[b][value ^ flip].append(at)
        self.places = {x: sorted(p) for x, p in places.items()}
        self.known = np.array(sorted(places), np.uint64)

    def matches(self, text: str | None, least: float) -> dict[int, tuple[float, int]]:
        """Best similarity, and the word it starts at, of each item found in the text."""
        words = words_of(text)
        get = self.vocabulary.get
        ids = np.array([get(w, 0) for w in words], np.uint64)
        found: dict[int, tuple[float, int]] = {}
        for size, items in enumerate(self.short):
            if items:
                keys = shingle_hashes(ids, size)
                for at in np.flatnonzero(np.isin(keys, np.array(list(items), np.uint64)))[::-1].tolist():
                    found |= {item_id: (1.0, -at) for item_id in items[int(keys[at])]}
        known = ids > 0
        full = np.flatnonzero(np.convolve(known, np.ones(SHINGLE, np.int64), "valid") == SHINGLE) \
            if len(ids) >= SHINGLE else []
        if not len(full) or not len(self.known):
            return {i: (score, -start) for i, (score, start) in found.items()}
        keys = mixed(ids[full])
        for k in range(1, SHINGLE):
            keys = joined(keys, ids[full + k])
        hit = self.known[np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)] == keys
        windows = {(min(max(at - offset, 0), max(len(ids) - size, 0)), size)
                   for at, x in zip(full[hit].tolist(), keys[hit].tolist()) for offset, size in self.places[x]}
        if windows:  # equal ids for unknown words would make equal shingles, which pull a fingerprint one way
            for at in np.flatnonzero(~known).tolist():
                ids[at] = UNKNOWN + crc32(words[at])
        for start, size in sorted(windows):
            shingles = shingle_hashes(ids[start:start + size])
            print_ = simhash(shingles)
            near = {i for b, value in enumerate(print_.to_bytes(BLOCKS, "big")) for i in self.near[b].get(value, ())}
            counts = Counter(shingles.tolist())
            for i in near:
                item_id, _, other, item = self.items[i]
                if (print_ ^ other).bit_count() <= RADIUS and (score := similarity(counts, item)) >= least:
                    found[item_id] = max(found.get(item_id, (0.0, 0)), (score, -start))
        return {i: (score, -start) for i, (score, start) in found.items()}


MATCHES = "array<struct<item_id: bigint, similarity: double, word: bigint>>"


def find_items(documents: DataFrame, benchmark: DataFrame, least: float = 0.8,
               part: int = 20_000_000, shortest: int = 1) -> DataFrame:
    """Add ``matches``: the benchmark items that each document holds.

    ``benchmark`` has ``item_id`` and ``text``.  It is searched in parts of about
    ``part`` characters, so what workers hold is bounded however large it is.  Items under
    five words have no shingles and are found as whole sequences of words; those of fewer than
    ``shortest`` words are left out.  Null texts and empty tables match nothing.  All
    columns of ``documents`` stay; ``word`` counts from 0.
    """
    spark, name = documents.sparkSession, "matches"
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-size // part) or 1
    found = documents.withColumn(name, F.array().cast(MATCHES))
    for k in range(parts):
        rows = (benchmark.filter("text is not null and item_id is not null")
                .filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k)
                .select("item_id", "text").distinct().collect())
        broadcast = spark.sparkContext.broadcast(sorted((r["item_id"], r["text"]) for r in rows))

        def search(batches: Iterator[pa.RecordBatch], broadcast=broadcast) -> Iterator[pa.RecordBatch]:
            index = ItemIndex([(i, text) for i, text in broadcast.value if len(words_of(text)) >= shortest])
            for batch in batches:
                new = [[{"item_id": i, "similarity": score, "word": word} for i, (score, word) in
                        sorted(index.matches(text, least).items())] for text in batch.column("text").to_pylist()]
                place = batch.schema.get_field_index(name)
                both = [[*old, *more] for old, more in zip(batch.column(place).to_pylist(), new)]
                yield batch.set_column(place, batch.schema.field(place), pa.array(both, batch.schema.types[place]))

        found = found.mapInArrow(search, found.schema)
    return found
