import random

import numpy as np
import pytest

from patentlens.llm import periodic_runs as pr
from tests.llm.corpus import ODD_TEXTS, documents


def by_hand(words):
    """Runs by comparing every word with the one each period later."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                continue
            length = i - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(r, words):
    made = []
    while len(made) < words:
        phrase = [r.choice("abcde") for _ in range(r.randrange(1, 9))]
        made += phrase * r.choice([1, 1, 2, 4, 5, 9])
    return made[:words]


def test_runs_against_all_periods():
    r = random.Random(3)
    for _ in range(400):
        texts = [[w.encode() for w in repetitive(r, r.choice([0, 1, 5, 6, 30, 150]))] for _ in range(r.randrange(1, 6))]
        assert [[tuple(run) for run in found.tolist()] for found in pr.find_runs(texts)] == [by_hand(t) for t in texts]


@pytest.mark.parametrize("way", [1, -1])
def test_grammar_tells_how_far_places_agree(way):
    r = random.Random(way)
    words = [9, *(ord(w) - 97 for w in repetitive(r, 500)), 10]
    grammar = pr.Grammar(np.array(words), 9)
    pairs = [(i, j) for i, j in ((r.randrange(1, 501), r.randrange(1, 501)) for _ in range(3000)) if i != j]
    for (i, j), length in zip(pairs, grammar.agree(*np.array(pairs).T, way)):
        expected = 0
        while words[i + way * expected] == words[j + way * expected]:
            expected += 1
        assert length == expected


def test_documents_are_collapsed(spark):
    r = random.Random(4)
    texts = ODD_TEXTS + ["go " * 50_000, " ".join(["a b c"] * 4 + ["a"])] + ["\t".join(repetitive(r, 60)) for _ in range(300)]
    rows = pr.collapse_runs(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").split()
        runs = [tuple(run) for run in row.runs]
        if len(words) < 1000:
            assert runs == by_hand(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert {r.doc_id: r.collapsed for r in rows}[len(ODD_TEXTS)] == "go"
    assert pr.collapse_runs(documents(spark, [])).count() == 0


def test_grid_in_portions(monkeypatch):
    whole = np.concatenate([np.stack(part) for part in pr.grid(3000)], axis=1)
    monkeypatch.setattr(pr, "GRID_POINTS", 100)
    parts = list(pr.grid(3000))
    assert len(parts) > 10 and (np.concatenate([np.stack(p) for p in parts], axis=1) == whole).all()
