"""Arrow helpers for work that repeats for every word of a batch of texts.

Most words of a text occur again and again.  Splitting a batch of texts and
numbering its distinct words happens inside Arrow; Python then looks at each
distinct word once, and numpy puts the per-word results back in text order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one step of a Python worker holds in split form.
STEP_BYTES = 6 << 20


def steps(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def distinct(lists: pa.ListArray) -> tuple[list, np.ndarray, np.ndarray]:
    """Distinct values of a list array, each element's number among them, and the lists' ends."""
    numbered = lists.flatten().dictionary_encode()
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    return numbered.dictionary.to_pylist(), numbered.indices.to_numpy(), ends


class WordTable(dict):
    """Remembers the bytes computed for a word; forgets everything once ``most`` words are held.

    Words of over 64 characters are not remembered, so its memory is bounded.
    """

    def __init__(self, compute: Callable[[list[str]], list[bytes]], most: int = 700_000):
        super().__init__()
        self.compute, self.most = compute, most

    def of(self, words: list[str]) -> list[bytes]:
        new = [w for w in words if w not in self]
        if not new:
            return [self[w] for w in words]
        fresh = dict(zip(new, self.compute(new)))
        found = [fresh[w] if w in fresh else self[w] for w in words]
        if len(self) + len(fresh) > self.most:
            self.clear()
        self.update((w, v) for w, v in fresh.items() if len(w) <= 64)
        return found


def gathered(values: list[bytes], numbers: np.ndarray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The values in the order of ``numbers``, joined, and how many items each one has."""
    width = np.dtype(dtype).itemsize
    sizes = np.fromiter(map(len, values), dtype=np.int64, count=len(values)) // width
    offsets = np.zeros(len(values) + 1, dtype=np.int32)
    np.cumsum(sizes, out=offsets[1:])
    table = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(values), dtype=dtype))
    return table.take(pa.array(numbers)).flatten().to_numpy(zero_copy_only=False), sizes[numbers]
