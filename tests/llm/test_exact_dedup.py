import random
from hashlib import sha256

from patentlens.llm import exact_dedup as ed
from tests.llm.corpus import ODD_TEXTS, documents


def found(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in df.collect()}


def test_keeps_the_smallest_id_of_equal_texts(spark):
    got = found(ed.exact_duplicates(documents(spark, ["a b", "a  b", "a\t\nb", "a b ", "c", "c"], 10)))
    assert got == {10: (10, 3, True), 11: (10, 3, False), 12: (10, 3, False), 13: (13, 1, True), 14: (14, 2, True), 15: (14, 2, False)}


def test_odd_texts_and_no_texts(spark):
    got = found(ed.exact_duplicates(documents(spark, ODD_TEXTS)))
    assert got[0] == (0, 3, True) and got[1] == (0, 3, False) and got[6] == (0, 3, False)
    assert got[2] == (2, 1, True) and got[7] == (3, 2, False) and got[9] == (8, 2, False)
    assert found(ed.exact_duplicates(documents(spark, []))) == {}


def test_filter_keeps_rows_without_an_id_and_all_columns(spark):
    docs = documents(spark, ["a", "a", "b"])
    docs = docs.unionByName(docs.where("text = 'b'").selectExpr("cast(null as long) doc_id", "'z' text", "* except (doc_id, text)"))
    kept = ed.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == ["a", "b", "z"]


def test_one_row_of_each_text_stays_whatever_the_ids(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c"), (None, "c"), (None, "d"), (2, "d")]
    kept = ed.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [("a", 1), ("b", 1), ("c", None), ("d", 2)]


def test_index_retires_and_inserts_over_several_runs(spark):
    def digests(ids):
        return spark.createDataFrame([(i, bytearray(sha256(str(i % 50).encode()).digest())) for i in ids], "doc_id long, digest binary")

    index = ed.update_index(digests(range(100)), 3)
    index = ed.update_index(digests(range(100, 130)), 3, index, retired=digests(range(10)).select("digest"))
    live = {bytes(r.digest): (r.keep_id, r.group_size) for r in index.where("digest IS NOT NULL").collect()}
    # Retired texts are new again: 100 to 109 have the digests of 0 to 9.
    expected = {i: (i + 100, 1) if i < 10 else (i, 3 if i < 30 else 2) for i in range(50)}
    assert live == {sha256(str(i).encode()).digest(): v for i, v in expected.items()}


def test_filter_never_forgets_and_forgets_what_is_deleted():
    r = random.Random(5)
    digests = [r.randbytes(32) for _ in range(5000)]
    made = ed.filter_of(digests, groups=4)
    assert all(d in made for d in digests)
    for d in digests[:4000]:
        made.delete(d)
    assert all(d in made for d in digests[4000:])
    assert sum(d in made for d in digests[:4000]) < 40
    assert sum(r.randbytes(32) in made for _ in range(4000)) < 40
