"""Exact token counts at every prefix of a text, by dynamic programming.

For a byte-pair model the encoding of a prefix is the encoding of a shorter
prefix plus one last token: the only token of the vocabulary that ends there
and that the model leaves beside the token before it.  So one pass over a text
finds the last token, and with it the count, at every prefix.  Counts then
answer how long a text is in tokens and where it must be cut for a budget,
without encoding anything again.

Merges never cross the start of a run of spaces, so the pass runs once for each
distinct word, and the counts of a text are running sums over its words.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.llm.words import WordTable, distinct, gathered, steps

#: The mark that the model puts in the place of a space.
SPACE = "▁"


class PrefixCounter:
    """Token counts of all prefixes under a SentencePiece byte-pair model with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        special = (self.library.is_control, self.library.is_unknown, self.library.is_byte, self.library.is_unused)
        self.scores = {self.library.id_to_piece(i): self.library.get_score(i)
                       for i in range(size) if not any(f(i) for f in special)}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.scores):
            raise ValueError("the model has pieces that span words")
        self.longest = max(map(len, self.scores))
        self.beside: dict[tuple[str, str], bool] = {}
        self.words = WordTable(self.within)

    def _merged(self, text: str) -> list[str]:
        """``text`` after all merges: the best-scored pair first, the leftmost of equals."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _stays(self, before: str, token: str) -> bool:
        key = (before, token)
        known = self.beside.get(key)
        if known is None:
            if len(self.beside) > 1_000_000:
                self.beside.clear()
            known = self.beside[key] = self._merged(before + token) == ([before, token] if before else [token])
        return known

    def within(self, words: list[str]) -> list[bytes]:
        """Counts at each character of a space and a word, for each word.

        The words are taken in sorted order, and each goes on from the prefix
        that it shares with the one before.
        """
        scores, longest, beside = self.scores, self.longest, self.beside
        found: dict[str, bytes] = {}
        before, last, counts = "", [""], [0]
        for word in sorted(set(words)):
            text = SPACE + word.replace(" ", SPACE)
            shared = 0
            for a, b in zip(before, text):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], counts[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                for start in range(max(0, end - longest), end):
                    token = text[start:end]
                    if token in scores or start == end - 1:
                        stays = beside.get((last[start], token))
                        if stays or stays is None and self._stays(last[start], token):
                            last.append(token)
                            counts.append(counts[start] + (1 if token in scores else len(token.encode())))
                            break
                else:
                    raise ValueError(f"no encoding ends at character {end} of {word[:80]!r}")
            before = text
            found[word] = array("i", counts[1:]).tobytes()
        return [found[w] for w in words]

    def counts(self, texts: pa.Array) -> pa.ListArray:
        """For each text, the counts of its prefixes of 0, 1, 2 ... characters."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.string()), ""), SPACE, " ")
        runs = pc.match_substring_regex(texts, r"  |\A ").to_numpy(zero_copy_only=False)
        if runs.any():
            # Runs of spaces form tokens of their own and stay with the word after them.
            lists = pa.array([[w[1:] for w in re.findall(" +[^ ]*", " " + t)] if many else t.split(" ")
                              for t, many in zip(texts.to_pylist(), runs)], type=pa.list_(pa.string()))
        else:
            lists = pc.split_pattern(texts, " ")
        words, numbers, ends = distinct(lists)
        counts, sizes = gathered(self.words.of(words), numbers, "i4")
        stops = np.cumsum(sizes)
        offsets = np.concatenate([[0], stops[ends - 1]])
        # What all words before one have together, less what the texts before its own have.
        before = np.concatenate([[0], np.cumsum(counts[stops - 1], dtype=np.int64)])
        firsts = np.concatenate([[0], ends[:-1]])
        before = before[:-1] - np.repeat(before[firsts], ends - firsts)
        counts = counts + np.repeat(before, sizes).astype(np.int32)
        counts[offsets[:-1]] = 0  # the space that the model puts before a text counts with its first character
        return pa.ListArray.from_arrays(offsets.astype(np.int32), counts)


_counters: dict[int, PrefixCounter] = {}


def _counter(model: bytes) -> PrefixCounter:
    key = zlib.crc32(model)
    if key not in _counters:
        _counters[key] = PrefixCounter(model)
    return _counters[key]


def with_prefix_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` of the text in UTF-8, and ``prefix_tokens``.

    Element i (from 0) of ``prefix_tokens`` is the exact number of tokens of the
    text's first i characters, so the last one counts the whole text.  A null
    text is an empty one: no bytes and the single count 0.  Repeated rows are
    counted each; other columns are not read.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in steps(batches, limit=3 << 20):
            text = batch.column("text")
            size = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), size, counter.counts(text)],
                                             names=["doc_id", "n_bytes", "prefix_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, prefix_tokens array<int>")


def tokens_of(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1).cast("long")


def longest_prefix_within(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix that takes at most ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda n: n <= budget)
    return F.size(prefix_tokens) - F.array_position(F.reverse(fits), True)
