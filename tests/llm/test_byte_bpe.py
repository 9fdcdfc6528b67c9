import os
import random

import numpy as np
import pytest
import tiktoken

from patentlens.llm import byte_bpe as bb
from tests.llm.corpus import ODD_TEXTS, documents

PIECES = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "a", "ab", " the", "'s", "'ll", "1", "²", "é", "漢", "!?", "̀", "🙂", "\x00", "_", "​"]


@pytest.fixture(scope="module")
def ranks():
    return bb.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=bb.SPLIT_PATTERN, mergeable_ranks=bb.Encoder(ranks).ranks, special_tokens={})


def test_ids_equal_the_library(ranks, library):
    made, r = bb.Encoder(ranks), random.Random(1)
    texts = ["".join(r.choices(PIECES, k=r.randrange(14))) for _ in range(4000)]
    texts += ["ab" * 40_000, "a" * 9_999, "".join(r.choices("abcdefgh", k=30_000))]
    for text in texts:
        assert np.frombuffer(made.encode(text), np.int32).tolist() == library.encode_ordinary(text)


def test_documents_round_trip(spark, ranks, library):
    got = {r.doc_id: r for r in bb.decode(bb.encode(documents(spark, ODD_TEXTS), ranks), ranks).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert bytes(got[i].bytes) == (text or "").encode() and got[i].token_ids == library.encode_ordinary(text or "")
    assert bb.decode(bb.encode(documents(spark, []), ranks), ranks).count() == 0


def test_queue_order():
    queue, r = bb.RankQueue(5000), random.Random(4)
    entries = [(r.randrange(5000), r.randrange(100)) for _ in range(3000)]
    for entry in entries:
        queue.push(*entry)
    assert [queue.pop() for _ in entries] == sorted(entries) and not queue.buckets and queue.top == 0


def test_short_pieces_merge_as_with_a_queue(ranks, monkeypatch):
    r, made = random.Random(4), bb.Encoder(ranks)
    pieces = [bytes(r.choices(b" aeinorst\xc3\xa9", k=r.randrange(1, 33))) for _ in range(2000)]
    short = [made.merge(p) for p in pieces]
    monkeypatch.setattr(bb, "SHORT_PIECE", 0)
    assert short == [made.merge(p) for p in pieces]
