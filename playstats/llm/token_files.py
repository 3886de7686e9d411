"""Token ids in Parquet: encode documents, write them in id order, read back what is needed.

Each row holds one document: its id, the number of its ids, where they start
within the file set, and the ids as a list column.  The list column is
dictionary-encoded (a vocabulary fits a dictionary page, so an id takes as many
bits as the vocabulary needs), row groups have a set size, and the writer adds
page indexes.  A reader that selects only the metadata columns never touches
the ids, and a filter on ``doc_id`` skips row groups and pages, as the rows are
in ascending order of it.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playstats.llm.words import WordTable, distinct, gathered, steps

ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 1 << 20

#: White space next to which a text is not cut into words: anything but single
#: spaces and line ends between other characters.
_IRREGULAR = (r"[ \n][ \n]|\A[ \n]|[ \n]\z"
              r"|[\t\r\f\v\x1c-\x1f\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

#: Words that the tokenizer gets as one text: it takes longer for each word of a long text.
TEXT_WORDS = 50


class Encoder:
    """Encodes texts as the tokenizer does, remembering the ids of words it has seen.

    A byte-level tokenizer first cuts a text where white space begins and never
    merges across such a cut.  A text whose words are parted by single spaces or
    line ends can therefore be encoded word by word, each with the white space
    before it.  Other texts, and all texts under other kinds of tokenizers, are
    encoded whole.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        kind = json.loads(definition)
        before = kind.get("pre_tokenizer") or {}
        line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.by_word = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                        and not before.get("add_prefix_space") and not kind.get("normalizer")
                        and len(line_end) == 1
                        and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"]
                                    for t in kind.get("added_tokens", [])))
        self.line_end = line_end[0] if line_end else 0
        # A byte-level vocabulary writes the space as "Ġ"; an id that starts with it starts a word.
        self.after_space = np.zeros(max(self.tokenizer.get_vocab().values(), default=0) + 1, dtype=bool)
        self.after_space[[i for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if t.startswith("Ġ")]] = True
        self.words = WordTable(self._encode_words)
        self.words["\n"] = np.array([self.line_end], dtype="<i4").tobytes()

    def _ids(self, text: str) -> list[int]:
        """Ids alone; the batch call leaves out each token's place in the text, which takes a third of the time."""
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words, each with the space before it, or the line end that it begins with."""
        found: dict[str, bytes] = {"\n": np.array([self.line_end], dtype="<i4").tobytes()}
        for after_line in (False, True):
            some = [w for w in words if w.startswith("\n") == after_line and w != "\n"]
            before = "" if after_line else " "
            for i in range(0, len(some), 20 * TEXT_WORDS):
                part = some[i:i + 20 * TEXT_WORDS]
                texts = [before + before.join(part[j:j + TEXT_WORDS]) for j in range(0, len(part), TEXT_WORDS)]
                encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
                ids = np.array([i for e in encoded for i in e.ids], dtype="<i4")
                first = np.flatnonzero(ids == self.line_end if after_line else self.after_space[ids]).tolist()
                joined = ids.tobytes()
                found.update((w, joined[4 * a:4 * b]) for w, a, b in zip(part, first, [*first[1:], len(ids)], strict=True))
        return [found[w] for w in words]

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Ids of each text followed by ``end_id``; a null text is empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if self.by_word:
            whole = pc.match_substring_regex(texts, _IRREGULAR).to_numpy(zero_copy_only=False)
        else:
            whole = np.ones(len(texts), dtype=bool)
        parts = []
        if not whole.all():
            regular = texts.filter(pa.array(~whole))
            marked = pc.binary_join_element_wise("\n", pc.replace_substring(regular, "\n", " \n"), "")
            words, numbers, ends = distinct(pc.split_pattern(marked, " "))
            ids, sizes = gathered(self.words.of(words), numbers, "<i4")
            offsets = np.concatenate([[0], np.cumsum(sizes)[ends - 1]]).astype(np.int32)
            # Each text begins with the line end that was put before it; with the
            # end id in its place and all moved by one, it closes the text before.
            ids = ids.copy()
            ids[offsets[:-1]] = end_id
            parts.append(pa.ListArray.from_arrays(offsets, np.roll(ids, -1)))
        if whole.any():
            rest = texts.filter(pa.array(whole)).to_pylist()
            found = [[*self._ids(t), end_id] for t in rest]
            parts.append(pa.array(found, type=pa.list_(pa.int32())))
        if len(parts) == 1:
            return parts[0].cast(pa.list_(pa.int32()))
        order = np.argsort(np.argsort(whole, kind="stable"), kind="stable")
        return pa.concat_arrays([p.cast(pa.list_(pa.int32())) for p in parts]).take(pa.array(order))


_encoders: dict[int, Encoder] = {}


def _encoder(definition: str) -> Encoder:
    """One encoder for each tokenizer and Python worker, so words stay known between tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders[key] = Encoder(definition)
    return _encoders[key]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Encode every ``text`` and write the ids under ``path`` in ascending ``doc_id`` order.

    Columns written: ``doc_id``, ``file_part`` (number of the file),
    ``start_in_part`` (ids before the document in its file), ``n_tokens`` (with
    the end id) and ``ids``.  A null text is an empty one, so it holds only the
    end id; rows with a null ``doc_id`` come first; repeated rows are all
    written; other columns are not read.  An empty table gives a folder
    without rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(definition), TaskContext.get().partitionId(), 0
        for batch in steps(batches):
            ids = encoder.encode(batch.column("text"), end_id)
            sizes = pc.list_value_length(ids).to_numpy(zero_copy_only=False).astype(np.int64)
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(sizes), part, dtype=np.int32)),
                 pa.array(starts), pa.array(sizes), ids],
                names=["doc_id", "file_part", "start_in_part", "n_tokens", "ids"])

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, file_part int, start_in_part long, n_tokens long, ids array<int>")
     .write.option("compression", "zstd").option("parquet.enable.dictionary", "true")
     .option("parquet.dictionary.page.size", str(PAGE_BYTES)).option("parquet.page.size", str(PAGE_BYTES))
     .option("parquet.block.size", str(row_group_bytes)).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with ``start``: how many ids all documents before one have together.

    Spark reads only the columns that are then selected, so metadata costs no
    read of ids.
    """
    files = spark.read.parquet(path)
    # One row for each file, so a single ordered window over them stays small.
    before = Window.orderBy("file_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (files.groupBy("file_part").agg(F.sum("n_tokens").alias("part_tokens"))
             .select("file_part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start")))
    # A few bytes for each file, so every task can hold them and the ids need no shuffle.
    return (files.join(F.broadcast(parts), "file_part")
            .select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"))


def with_ids_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""
    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            raw = memoryview(ids.flatten().to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
            ends = np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False)).tolist()
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")),
                                              pa.array(sums, type=pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
