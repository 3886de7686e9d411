"""Fill-in-the-middle rearrangement of texts, for training models that complete a gap.

A text is cut into units: a word with the white space before it, or the white
space at the end of the text.  Two cuts split the units into prefix, middle and
suffix, and the middle moves to the end behind marks that name the parts.

The cuts are found without splitting any text.  A batch of texts is one row of
bytes, seen as 64-bit words.  Arithmetic on whole words marks every byte that ends
a unit, the marks of each word are counted, the running counts are searched for
the word that holds a cut, and the place inside that word follows from the
running count of its own marks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.llm.words import steps

#: Percent of texts that are rearranged, and percent of these that begin with the suffix.
SHARE, SUFFIX_FIRST = 50, 80
SEED = 42
PLAIN, PREFIX_FIRST_FORM, SUFFIX_FIRST_FORM = "plain", "psm", "spm"
#: A text that holds one of these marks already stays as it is.
_MARK = "<[PSM]>"


def _all(byte: int) -> np.uint64:
    """A word whose eight bytes are all ``byte``."""
    return np.uint64(byte * 0x0101010101010101)


_LOW, _HIGH = _all(0x7F), _all(0x80)


def _white_space(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a space or lies between tab and carriage return."""
    other = words ^ _all(0x20)
    blank = ~(((other & _LOW) + _LOW) | other)
    low = words & _LOW
    control = (low + _all(0x80 - 0x09)) & ~(low + _all(0x80 - 0x0E)) & ~words
    return (blank | control) & _HIGH


class Marks:
    """Bytes marked by their high bits, with counts before any byte and places by number."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def count(self, upto: np.ndarray) -> np.ndarray:
        """Marks on the first ``upto`` bytes."""
        word, byte = upto >> 3, (upto & 7).astype(np.uint64)
        inside = self.words[word] & ((np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1))
        return self.before[word] + np.bitwise_count(inside)

    def after(self, number: np.ndarray) -> np.ndarray:
        """The place behind the mark with this number, counted from 1."""
        word = np.searchsorted(self.before, number, side="left") - 1
        wanted = (number - self.before[word]).astype(np.uint64)
        running = (self.words[word] >> np.uint64(7)) * _all(1)  # each byte holds the marks up to it
        reached = ((running | _HIGH) - wanted * _all(1)) & _HIGH
        return word * 8 + 9 - np.bitwise_count(reached)


class Units:
    """Units and characters of a batch of texts."""

    def __init__(self, texts: pa.StringArray):
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        self.bytes = memoryview(data)[ends[0]:ends[-1]] if data is not None else memoryview(b"")
        self.ends = ends - ends[0]
        words = np.zeros(len(self.bytes) // 8 + 1, dtype="<u8")
        words.view(np.uint8)[:len(self.bytes)] = np.frombuffer(self.bytes, dtype=np.uint8)
        space = _white_space(words)
        following = (space >> np.uint64(8)) | np.append(space[1:] << np.uint64(56), np.uint64(0))
        last = ~space & following
        last.view(np.uint8)[self.ends[1:][np.diff(self.ends) > 0] - 1] = 0x80
        self.units = Marks(last)
        self.characters = Marks((~words | (words << np.uint64(1))) & _HIGH)
        self.first = self.units.count(self.ends[:-1])
        self.sizes = self.units.count(self.ends[1:]) - self.first

    def place(self, units: np.ndarray) -> np.ndarray:
        """Where so many units of each text end."""
        return np.where(units > 0, self.units.after(np.maximum(1, self.first + units)), self.ends[:-1])


def _draws(ids: list, seed: int) -> np.ndarray:
    """Four whole numbers for each document, the same in every run."""
    found = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids]
    return np.frombuffer(b"".join(found), dtype=">u4").reshape(-1, 4).astype(np.int64)


def rearranged(docs: DataFrame, seed: int = SEED, share: int = SHARE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``doc_id``, ``text``, ``units``, ``form``, ``prefix_chars`` and ``middle_chars`` of every row.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain`` for texts that stay as they are: those not drawn, empty
    ones and those that hold a mark.  The lengths count characters and are null
    for plain texts.  A null text is an empty one.  Draws depend on the seed and
    ``doc_id`` alone, so repeated ids are cut alike.  Other columns are not read.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            texts = pc.fill_null(batch.column("text").cast(pa.string()), "")
            units = Units(texts)
            draws = _draws(batch.column("doc_id").to_pylist(), seed)
            one, other = draws[:, 0] % (units.sizes + 1), draws[:, 1] % (units.sizes + 1)
            middle, suffix = units.place(np.minimum(one, other)), units.place(np.maximum(one, other))
            start = units.ends[:-1]
            marked = pc.match_substring_regex(texts, _MARK).to_numpy(zero_copy_only=False)
            plain = (units.sizes == 0) | marked | (draws[:, 2] % 100 >= share)
            form = np.where(plain, PLAIN, np.where(draws[:, 3] % 100 < suffix_first, SUFFIX_FIRST_FORM, PREFIX_FIRST_FORM))
            at = [units.characters.count(x) for x in (start, middle, suffix)]
            out = []
            for kind, a, b, c, d in zip(form.tolist(), start.tolist(), middle.tolist(), suffix.tolist(), units.ends[1:].tolist()):
                if kind == PLAIN:
                    out.append(bytes(units.bytes[a:d]))
                elif kind == PREFIX_FIRST_FORM:
                    out.append(b"".join((b"<P>", units.bytes[a:b], b"<S>", units.bytes[c:d], b"<M>", units.bytes[b:c])))
                else:
                    out.append(b"".join((b"<S>", units.bytes[c:d], b"<P>", units.bytes[a:b], b"<M>", units.bytes[b:c])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(out, pa.binary()).cast(pa.string()), pa.array(units.sizes),
                 pa.array(form.tolist(), pa.string()), pa.array(at[1] - at[0], mask=plain), pa.array(at[2] - at[1], mask=plain)],
                names=["doc_id", "text", "units", "form", "prefix_chars", "middle_chars"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, text string, units long, form string, prefix_chars long, middle_chars long")


def restored(text: Column, form: Column) -> Column:
    """The text before it was rearranged."""
    return (F.when(form == PREFIX_FIRST_FORM, F.regexp_replace(text, "(?s)^<P>(.*)<S>(.*)<M>(.*)", "$1$3$2"))
            .when(form == SUFFIX_FIRST_FORM, F.regexp_replace(text, "(?s)^<S>(.*)<P>(.*)<M>(.*)", "$2$3$1"))
            .otherwise(text))
