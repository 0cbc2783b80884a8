import os
import random
import tempfile
import tracemalloc
import zlib
from array import array

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm import bpe, token_counts, token_store
from tests.llm.conftest import ODD_TEXTS

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
CODEC = bpe.BytePairCodec(PATH)
COUNTER = token_counts.TokenCounter(PATH)
PARTS = [*"abeinrst  .,'\n\té日🙂1", "ing", " the", " word", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(PARTS), max_size=60).map("".join)


def library_ids(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_ids_and_counts_equal_the_library(text):
    ids = library_ids(text)
    assert list(CODEC.encode(text)) == ids
    assert CODEC.decode(CODEC.encode(text)) == LIBRARY.decode(ids, skip_special_tokens=False) == text
    assert COUNTER.count(text) == len(ids)


def test_chunks_do_not_change_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 5)
    for text in ODD_TEXTS[:9]:
        assert COUNTER.count(text or "") == len(library_ids(text or ""))


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.integers(1, 9))
def test_any_chunk_size_and_few_states_give_the_same_count(text, size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "CHUNK_CHARS", size)
        patch.setattr(token_counts, "COMPILED_STATES", 3)
        patch.setattr(token_counts, "REMEMBERED_WORDS", 0)
        assert COUNTER.count(text) == len(library_ids(text))


@pytest.mark.parametrize("part", ["aGk3/x9Q+", "word\n", "日本語、", "abcdefgh"])
def test_long_texts_without_spaces_take_little_memory(part):
    # Made up for the test: encoded bytes, one word a line, ideographs, and a single word.
    text = part * 400_000
    expected = len(library_ids(text))
    tracemalloc.start()
    try:
        counted = COUNTER.count(text)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted == expected and peak < 20_000_000


def test_prefix_scan_composes_in_order():
    assert token_counts.prefix_scan(list("abcde"), str.__add__) == ["a", "ab", "abc", "abcd", "abcde"]


@pytest.mark.parametrize("ids", [[], [1], [1, 1], [7] * 1001, [1, 2] * 50, list(range(9)) * 40])
@pytest.mark.parametrize("size", [10, 100_000])
def test_grammar_restores_every_range(ids, size):
    grammar = token_store.compress(np.array(ids, np.uint32), size)
    assert token_store.expand(grammar).tolist() == ids
    assert len(grammar.symbols) <= len(ids)
    for start in range(0, len(ids), 7):
        assert token_store.expand(grammar, start, min(start + 5, len(ids))).tolist() == ids[start : start + 5]


def test_token_files_hold_all_documents_in_order(spark, odd_documents):
    path = tempfile.mkdtemp() + "/files"
    token_store.write_token_files(odd_documents.repartition(3), path, PATH, 2)
    rows = token_store.read_token_files(spark, path).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, ODD_TEXTS, strict=True):
        ids = [*library_ids(text or ""), 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_store.read_document(spark, path, 8) == [*library_ids(ODD_TEXTS[8]), 2]
    assert token_store.read_document(spark, path, 99) is None


def test_columns_over_odd_documents_and_an_empty_table(odd_documents):
    rows = odd_documents.select("text", bpe.encoded(F.col("text"), PATH).alias("c"), bpe.round_trip(F.col("text"), PATH).alias("d")).collect()
    assert all(row.c.restored and row.c.ids == library_ids(row.text or "") and row.d.n_tokens == len(row.c.ids) for row in rows)
    counted = token_counts.token_counts(odd_documents, PATH)
    assert [r.n_tokens for r in counted.orderBy("doc_id").collect()] == [len(library_ids(t or "")) for t in ODD_TEXTS]
    assert token_counts.token_counts(odd_documents.limit(0), PATH).count() == 0


def test_words_merged_together_equal_words_merged_alone():
    draw = random.Random(1)
    words = {"".join(draw.choices("abcest hnoé日", k=draw.randint(1, 70))) for _ in range(3000)}
    assert CODEC.merge_all(words) == {w: array("I", CODEC.merge(w.encode())).tobytes() for w in words}


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXTS, max_size=5))
def test_ids_of_many_texts_equal_the_library(texts):
    assert [ids.tolist() for ids in CODEC.encode_all(texts)] == [library_ids(t) for t in texts]
