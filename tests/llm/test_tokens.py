"""Token files and prefix counts against the tokenizer libraries on whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playstats.llm import token_counts, token_files

PIECES = ["a", "b", "Thi", " ", " ", "\n", "'s", "1", "<|endoftext|>", "</s>", "é", "!", "😀", "\t", "▁", "   ", "ing"]


def _texts():
    """Made-up texts, many with odd white space."""
    rng = random.Random(5)
    odd = [None, "", " ", "\n", "a  b", " a", "a ", "word " * 3000, "x" * 5000, "one two\nthree four", "one two\nthree four"]
    return odd + ["".join(rng.choice(PIECES) for _ in range(rng.randint(1, 20))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 7) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3)


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_token_files_round_trip(spark, docs, folder, tmp_path):
    from tokenizers import Tokenizer
    file = os.path.join(folder, "byte_bpe_50k.json")
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, file)
    tokens = token_files.read_token_files(spark, path)
    library, start = Tokenizer.from_file(file), 0
    expected = []
    for i, text in enumerate(_texts()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((i, start, len(ids), ids))
        start += len(ids)
    assert [tuple(r) for r in tokens.orderBy("doc_id").collect()] == expected
    sums = {r.doc_id: r.ids_crc32 for r in token_files.with_ids_checksum(tokens).collect()}
    assert sums == {i: zlib.crc32(np.array(ids, dtype="<u4").tobytes()) for i, _, _, ids in expected}


def test_no_documents_give_no_tokens(spark, docs, folder, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs.limit(0), path, os.path.join(folder, "byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, path).count() == 0


def test_every_prefix_is_counted(docs, folder):
    from sentencepiece import SentencePieceProcessor
    file = os.path.join(folder, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    counted = token_counts.with_prefix_counts(docs, file)
    texts = _texts()
    rows = counted.withColumn("fits", token_counts.longest_prefix_within(F.col("prefix_tokens"), 5)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.n_bytes == len(text.encode()) and len(r.prefix_tokens) == len(text) + 1
        assert r.prefix_tokens[-1] == len(library.encode(text))
        if len(text) < 200:
            counts = [len(library.encode(text[:i])) for i in range(len(text) + 1)]
            assert r.prefix_tokens == counts
            assert r.fits == max(i for i, n in enumerate(counts) if n <= 5)


def test_word_by_word_encoding_equals_whole_texts():
    """More new words than one call takes, words that hold special strings or signs of the vocabulary, line ends."""
    encoder = token_files.Encoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read())
    texts = [" ".join(f"wórd{i}x{i * i}," for i in range(2500)), "\n".join(f"line{i} ß{i}" for i in range(1200)).strip(),
             "a <|endoftext|> b", "x<|endoftext|> y", "it's 'tis don't\nwe'll", "Ġ Ġa", "a\n\nb", " lead", "$$$ ***\n###", None, ""]
    whole = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    assert encoder.encode(pa.array(texts), 0).to_pylist() == whole
