import random

import numpy as np
import pytest

from patentlens.llm import repeated_passages as rp
from tests.llm.corpus import ODD_TEXTS, documents, prose


def kept_plainly(texts):
    """What stays of each text by looking up every string of 100 bytes."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            part = data[i : i + 100]
            if part in seen:
                gone[i : i + 100] = True
            seen.add(part)
        out.append(bytes(np.frombuffer(data, np.uint8)[~gone]))
    return out


def test_equals_looking_up_every_string(spark):
    r = random.Random(6)
    base = [prose(i, 60) for i in range(6)]
    texts = ["é" * 130, "ab" * 150, *ODD_TEXTS, *base]
    for i in range(40):  # pieces of earlier texts between new ones, some just too short
        source, size = r.choice(base), r.choice([99, 100, 101, 250])
        start = r.randrange(len(source) - size)
        texts.append(prose(50 + i, 8) + source[start : start + size] + prose(90 + i, 3) + r.choice(base)[:120])
    texts += texts[-3:]
    got = {x.doc_id: bytes(x.kept) for x in rp.remove_repeated(documents(spark, texts).repartition(3)).collect()}
    assert [got[i] for i in range(len(texts))] == kept_plainly(texts)


def test_cover_has_every_distance():
    assert {(a - b) % rp.PERIOD for a in rp.COVER for b in rp.COVER} == set(range(rp.PERIOD))


def test_fingerprints_do_not_depend_on_chunks(monkeypatch):
    data = np.frombuffer(prose(3, 700).encode() * 2, np.uint8)
    whole = rp.fingerprints(data, 100)
    monkeypatch.setattr(rp, "HASHED_BYTES", 1000)
    assert (rp.fingerprints(data, 100) == whole).all() and len(set(whole.tolist())) == len(whole) // 2 + 50


def test_no_documents_and_lengths(spark):
    assert rp.remove_repeated(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        rp.repeated_spans(documents(spark, []), length=20)


def test_rows_that_share_an_id_or_have_none_are_told_apart(spark):
    a, b = prose(1, 40), prose(2, 40)
    docs = spark.createDataFrame([(1, a), (1, a), (None, b), (None, b), (None, "new " + a)], "doc_id long, text string")
    kept = sorted((r.doc_id or 9, bytes(r.kept).decode()) for r in rp.remove_repeated(docs).collect())
    assert kept == sorted([(1, ""), (1, a), (9, ""), (9, b), (9, "new ")])


def test_different_strings_with_one_half_of_the_fingerprint_are_told_apart():
    entries = np.array([(7, 1, 0, 5), (7, 2, 1, 0), (7, 1, 3, 0), (7, 3, 2, 0), (9, 1, 4, 0)], rp.ENTRY)
    shared, later = rp._ties(entries)
    assert shared.tolist() == [True, False, True, False, False] and later.tolist() == [False, False, True, False, False]
    for width in (rp.CANDIDATE_KEY, rp.EXACT_KEY):
        sent = rp._unpacked([rp._columns(entries, width)], width)
        assert (sent["key"] == entries["key"]).all() and (sent["check"] == (entries["check"] if width > 8 else 0)).all()
        assert (sent[["doc", "at"]] == entries[["doc", "at"]]).all()


def test_packed_entries_come_back_and_take_little_more_than_their_fingerprints():
    r = np.random.default_rng(4)
    entries = np.zeros(16_000, rp.ENTRY)
    entries["key"] = r.integers(0, 2**63, len(entries))
    entries["check"] = r.integers(0, 2**16, len(entries))
    place = np.sort(r.integers(0, 2_000_000, len(entries)))
    entries["doc"], entries["at"] = 5_000_000_000 + place // 3000, place % 3000
    packed = rp._columns(entries, rp.EXACT_KEY)
    assert (rp._unpacked([packed], rp.EXACT_KEY) == entries).all()
    assert len(packed) < (rp.EXACT_KEY + 2) * len(entries)
