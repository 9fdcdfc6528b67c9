import random
import re

import pyarrow as pa

from patentlens.llm import line_dedup as ld
from tests.llm.corpus import ODD_TEXTS, documents, prose


def expected(texts):
    """Lines with an earlier match, by comparing all pairs."""
    seen, out = [], set()
    for d, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            words = re.findall(r"[^ \t-\r]+", line)
            if words:
                own = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
                if any(len(own & other) >= 0.8 * len(own | other) for other in seen):
                    out.add((d, n))
                seen.append(own)
    return out


def test_removes_what_all_pairs_would(spark):
    r, lines = random.Random(9), [prose(i, 30) for i in range(8)] + ["Menu", "a b c", "a b"]
    texts = []
    for i in range(40):
        chosen = []
        for line in r.choices(lines, k=4):
            words = line.split()
            if r.random() < 0.5:
                words[r.choice([0, -1])] = f"new{r.randrange(3)}"
            chosen.append(" ".join(words))
        texts.append("\n".join([*chosen, prose(100 + i, 12)]))
    texts += ODD_TEXTS
    found = ld.repeated_lines(documents(spark, texts)).collect()
    assert {(x.doc_id, x.line) for x in found} == expected(texts) and len(found) == len(expected(texts))
    assert all((x.match_doc_id, x.match_line) < (x.doc_id, x.line) for x in found)


def test_every_match_counts_and_joins_classes(spark):
    words = prose(7, 60).split()
    # The middle line matches both others, which do not match each other.
    ends = [" ".join(words[:50]), " ".join(words[8:58]), " ".join(words[4:54])]
    texts = [ends[0] + "\nMenu", ends[1], ends[2] + "\n\nMenu", ends[2] + "\r\nalone", None]
    found = {(r.doc_id, r.line): tuple(r)[2:] for r in ld.linked_lines(documents(spark, texts)).collect()}
    assert found == {
        (0, 0): (0, 0, 0, 0, 1, False),
        (0, 1): (0, 1, 0, 1, 0, False),
        (1, 0): (0, 0, 1, 0, 1, False),
        (2, 0): (0, 0, 2, 0, 2, True),
        (2, 2): (0, 1, 0, 1, 0, True),
        (3, 0): (0, 0, 2, 0, 2, True),
        (3, 1): (3, 1, 3, 1, 0, False),
    }


def test_variants_of_a_line_all_find_each_other(spark):
    r, words = random.Random(3), prose(8, 70).split()
    texts = []
    for _ in range(60):
        changed = list(words)
        for _ in range(r.randrange(3)):
            changed[r.randrange(70)] = f"new{r.randrange(50)}"
        texts.append(" ".join(changed))
    sets = {frozenset(tuple(t.split()[i : i + 5]) for i in range(66)) for t in texts}
    links = {a: sum(a != b and len(a & b) >= 0.8 * len(a | b) for b in sets) for a in sets}
    found = {x.doc_id: x.links for x in ld.linked_lines(documents(spark, texts)).collect()}
    assert found == {i: links[frozenset(tuple(t.split()[j : j + 5]) for j in range(66))] for i, t in enumerate(texts)}


def test_documents_lose_their_repeated_lines(spark):
    docs = documents(spark, ["one\ntwo", "two\n\nthree", None, "one"])
    kept = ld.drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {0: "one\ntwo", 1: "\nthree", 2: None, 3: ""}
    assert ld.repeated_lines(documents(spark, [])).count() == 0


def test_words_end_at_any_ascii_white_space(spark):
    cells = prose(20, 30).split()
    texts = [
        "Home page\r\n\r\nContact us\r\n\r\n",
        "Home page\n\nContact us\n \t\r",
        "\t".join(cells),
        "\t".join([*cells[:-1], "other"]),
        "Home\x0bpage\x0cContact",
        "Home page Contact",
    ]
    found = {(r.doc_id, r.line) for r in ld.repeated_lines(documents(spark, texts)).collect()}
    assert found == expected(texts) == {(1, 0), (1, 2), (3, 0), (5, 0)}
    kept = {r.doc_id: r.text for r in ld.drop_repeated_lines(documents(spark, texts)).collect()}
    assert kept[0] == texts[0] and kept[1] == "\n \t\r"


def test_rows_that_share_an_id_or_have_none_are_told_apart(spark):
    rows = [(1, "same\nlines"), (1, "same\nlines"), (2, "first\nunique"), (2, "second\nlines"), (None, "second\nlast"), (None, "last")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(((r.doc_id or 9, r.text) for r in ld.drop_repeated_lines(docs).collect()))
    assert kept[:4] == [(1, ""), (1, "same\nlines"), (2, "first\nunique"), (2, "second")]
    assert sorted("\n".join(text for _, text in kept[4:]).split()) == ["last"]
    found = ld.repeated_lines(docs).collect()
    assert sorted((r.doc_id or 9, r.line, r.match_doc_id or 9) for r in found)[:3] == [(1, 0, 1), (1, 1, 1), (2, 1, 1)] and len(found) == 5


def test_only_lines_that_may_match_are_read_again(spark, monkeypatch):
    shared, read = prose(5, 49), []
    # Half of the lines share most of their shingles, but too few to match; the other half match.
    texts = [f"{shared} {prose(50 + i, 11)}" for i in range(2)] + [f"{prose(9, 60)} new{i}" for i in range(2)]
    full_sets = ld._full_sets
    monkeypatch.setattr(ld, "_full_sets", lambda places, docs: read.extend(r[0] for r in places.collect()) or full_sets(places, docs))
    found = ld.repeated_lines(documents(spark, texts)).collect()
    assert [(r.doc_id, r.match_doc_id) for r in found] == [(3, 2)] and sorted(read) == [2, 3]


def test_lines_are_cut_and_hashed_alike_wherever_they_stand():
    lines = ["", "a b", " \t", "x" * 200 + " y", prose(1, 40), "été 東京 a b c d", "a b\r"]
    texts = ["\n".join(lines), "\n".join(lines * 9000), "", None, lines[4]]
    batch = pa.record_batch([pa.array(range(5)), pa.array(texts)], ["doc_id", "text"])
    found, hashes = set(), {}
    for sets in ld.line_sets(iter([batch])):
        for doc, line, size, value in zip(sets.doc.tolist(), sets.line.tolist(), sets.sizes.tolist(), sets.hashes().tolist()):
            words = (texts[doc].split("\n")[line] if doc != 1 else lines[line % 7]).split()
            assert size == len({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))})
            assert hashes.setdefault(tuple(words), value) == value
            found.add((doc, line))
    assert found == {(0, i) for i in (1, 3, 4, 5, 6)} | {(1, i) for i in range(63000) if i % 7 not in (0, 2)} | {(4, 0)}
    assert len(set(hashes.values())) == len(hashes) == 4
