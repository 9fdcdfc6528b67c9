import random
import re

import xxhash

from patentlens.llm import simhash_dedup as sd
from tests.llm.corpus import ODD_TEXTS, documents, prose


def plain_fingerprint(text):
    upper = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(upper))
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, distance):
    """Component of each id by comparing all pairs."""
    ids = sorted(prints)
    at = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if at[b] > at[a] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    at[b] = at[a]
                    changed = True
    return at


def test_fingerprints_of_odd_texts(spark):
    got = {r.doc_id: r.fingerprint % 2**64 for r in sd.near_duplicates(documents(spark, ODD_TEXTS)).collect()}
    assert got == {i: plain_fingerprint(t) for i, t in enumerate(ODD_TEXTS)}
    assert sd.near_duplicates(documents(spark, [])).count() == 0


def test_sets_equal_those_of_all_pairs(spark):
    r = random.Random(3)
    values = [0, 1, (1 << 63) | 7]
    while len(values) < 150:  # chains and clusters of fingerprints near each other
        values.append(r.choice(values) ^ sum(1 << r.randrange(64) for _ in range(r.randrange(6))))
    prints = {i: v for i, v in enumerate(values + values[:20])}
    rows = [(i, v - 2**64 if v >> 63 else v) for i, v in prints.items()]
    found = sd.near_duplicate_sets(spark.createDataFrame(rows, "doc_id long, fingerprint long"))
    assert {r.doc_id: r.component_id for r in found.collect()} == smallest_reachable(prints, 3)


def test_one_document_of_each_set_stays(spark):
    text = prose(7, 3000)
    docs = documents(spark, [text, text + " end", prose(8, 300), None, ""])
    kept = sd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_one_row_of_each_set_stays_whatever_the_ids(spark):
    a, b, c = (prose(i, 300) for i in range(3))
    rows = [(1, a), (1, a), (1, b), (None, a), (None, c), (None, c)]
    kept = sd.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(a, 1), (b, 1), (c, None)])
