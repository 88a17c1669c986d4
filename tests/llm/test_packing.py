import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoal.llm import packing as p

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(FILE)
WORDS = p.WordIds(TOKENIZER)


@given(st.lists(st.one_of(st.text(max_size=8), st.sampled_from(
    [" ", "\n", "\t", "\x1c", " ", "́", "don't", "Straße", "ÀÉÎ", "Ÿø", "a", "é", ".,", "&&&", "_", "-", "<", "'", ";", "ΟΔΟΣ", "<|endoftext|>", "12", "é!"])), max_size=8).map("".join))
def test_words_apart_give_the_same_ids(text):
    assert WORDS.of_text(text).tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_tokens_with_spaces():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "Some words, and\n\nmore  words"
    assert p.WordIds(tokenizer).of_text(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@given(st.integers(0, 10_000), st.integers(0, 12))
def test_binary_lengths(n, bits):
    lengths = p.binary_lengths(n, 1 << bits)
    assert sum(lengths) == n and lengths == sorted(lengths, reverse=True)
    assert all(x & (x - 1) == 0 for x in lengths) and max(lengths, default=0) <= 1 << bits
    assert len({x for x in lengths if x < 1 << bits}) == sum(x < 1 << bits for x in lengths)


def test_every_id_is_packed_once(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(p, "SLICE", 50)  # texts are read, and sequences sent on, in slices
    rows = [(1, "one two three " * 40), (2, None), (2, ""), (3, "Ünï 漢字\n\n" * 30), (3, "Ünï 漢字\n\n" * 30), (None, "x"), (4, "ab" * 500)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, length long")
    packed = p.pack(docs, FILE, longest=64)
    found = packed.collect()
    assert len({r.sequence_id for r in found}) == len(found) and all(r.offset == 0 for r in found)
    by_length = sorted(found, key=lambda r: r.sequence_id)
    assert [r.length for r in by_length] == sorted(r.length for r in found)
    texts = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.start, r.sequence_id)):
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert len(ids) == r.length <= 64
        texts[r.doc_id].append((r.start, ids, r.doc_tokens))
    for doc in (1, 4, None):
        expected = [*TOKENIZER.encode(dict(rows)[doc], add_special_tokens=False).ids, p.END]
        assert sum((ids for _, ids, _ in texts[doc]), []) == expected and {n for *_, n in texts[doc]} == {len(expected)}
    assert texts[2] == [(0, [p.END], 1)] * 2 and texts[3][::2] == texts[3][1::2]
    p.write_buckets(packed, str(tmp_path / "buckets"))
    assert spark.read.parquet(str(tmp_path / "buckets")).where("length = octet_length(ids) / 4").count() == len(found)


def test_empty_table_and_bad_length(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert p.pack(empty, FILE).count() == 0
    with pytest.raises(ValueError):
        p.pack(empty, FILE, longest=100)
