import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patentlens.llm import token_files as tf
from tests.llm.corpus import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def tokenizer():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


@settings(max_examples=80, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), min_size=1, max_size=400))
def test_blocks_round_trip(ids):
    packed = tf.pack_block(np.array(ids, np.uint32))
    assert tf.unpack_block(memoryview(b"xy" + packed), 2).tolist() == ids


def test_files_keep_documents_across_blocks_and_show_damage():
    r = np.random.default_rng(1)
    docs = [(i, r.integers(0, 50_000, n).astype(np.uint32)) for i, n in enumerate([1, 0, 30_000, 5, 8192, 1, 8191])]
    content = b"".join(part + b"\n" for part in tf.file_parts(docs))
    back = list(tf.file_documents(content))
    assert [(i, ids.tolist()) for i, ids in back] == [(i, ids.tolist()) for i, ids in docs]
    with pytest.raises(ValueError):
        list(tf.file_documents(content[:-9]))


def test_corpus_is_written_in_order_and_read_back(spark, tokenizer, scratch):
    texts = [*ODD_TEXTS, "It's <|endoftext|> (a) TEST, e.g. l'été; 3.14!", *(prose(i, 30) for i in range(50))]
    folder = os.path.join(scratch, "tokens")
    tf.write_token_files(documents(spark, texts, -5).repartition(4), folder, tokenizer)
    got = {r.doc_id: (r.start, bytes(r.ids)) for r in tf.with_starts(tf.read_token_files(spark, folder)).collect()}
    library, start = Tokenizer.from_str(tokenizer), 0
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, tf.END_ID], "<u4")
        assert got[i - 5] == (start, ids.tobytes())
        start += len(ids)


def test_documents_without_an_id_come_first(spark, tokenizer, scratch):
    rows = [(None, prose(i, 20 + i)) for i in range(6)] + [(i, prose(i, 9)) for i in (0, -3, 4)]
    folder = os.path.join(scratch, "tokens")
    tf.write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), folder, tokenizer)
    found = tf.with_starts(tf.read_token_files(spark, folder)).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None] * 6 + [-3, 0, 4]
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(9)]
    library = Tokenizer.from_str(tokenizer)
    texts = {np.array([*library.encode(t, add_special_tokens=False).ids, tf.END_ID], "<u4").tobytes() for _, t in rows[:6]}
    assert {bytes(r.ids) for r in found[:6]} == texts


def test_no_documents(spark, tokenizer, scratch):
    folder = os.path.join(scratch, "tokens")
    tf.write_token_files(documents(spark, []), folder, tokenizer)
    assert tf.with_starts(tf.read_token_files(spark, folder)).count() == 0


def test_words_that_differ_in_case_or_a_last_stop_are_merged_once(tokenizer, monkeypatch):
    made, merged = tf.Encoder(tokenizer), []
    merge = made._merge
    monkeypatch.setattr(made, "_merge", lambda piece: merged.append(piece) or merge(piece))
    texts = ["Zorblat zorblat. ZORBLAT, zorblat", None, " ", "ÉTÉ été, \u0130x i\u0307x. zorblat., zorblat"]
    library = Tokenizer.from_str(tokenizer)
    found = made.encode(pa.array(texts))
    assert [ids.tolist() for ids in found] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert merged.count("zorblat") == 1
