"""What several corpus operators need: words, hashes, groups of sorted rows, checkpoints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tastemeter.session import checkpoint_dir as shared_folder
from tastemeter.session import materialize as checkpointed

__all__ = ["WORD", "checkpointed", "joined", "mixed", "runs", "shared_folder", "sorted_groups"]

#: A word: a run of anything but ASCII white space (space, tab to carriage return).
WORD = r"[^\x20\x09-\x0D]+"


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values: equal in, equal out; every output bit depends on every input bit."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    return mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut a partition sorted by ``key`` into tables of whole groups.

    Each table holds every row of the keys in it, and as many keys as its
    batches brought, so many small groups cost one step and memory is bounded
    by a batch plus the largest group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1].as_py()
        start = int(np.searchsorted(keys.to_numpy(zero_copy_only=False), last))
        if start or (held and held[-1].column(key)[-1].as_py() != last):
            done = [*held, batch.slice(0, start)] if start else held
            yield pa.Table.from_batches(done).combine_chunks()
            held = [batch.slice(start)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def runs(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal values."""
    if not len(sorted_keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts = np.flatnonzero(np.r_[True, sorted_keys[1:] != sorted_keys[:-1]])
    return starts, np.r_[starts[1:], len(sorted_keys)]
