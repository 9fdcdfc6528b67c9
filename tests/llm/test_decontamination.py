from patentlens.llm import decontamination as dc
from tests.llm.corpus import ODD_TEXTS, documents, prose


def benchmark(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


def found(df):
    return {(r.doc_id, r.item_id): round(r.similarity, 3) for r in df.collect()}


def test_finds_whole_and_changed_items_and_leaves_others(spark):
    item, other = prose(1, 60), prose(2, 20)
    words = item.split()
    docs = documents(spark, [
        f"{prose(10, 50)}\n{item.upper()}! {prose(11, 50)}",  # other case and punctuation
        f"{prose(12, 50)} {' '.join(['new', *words[1:]])} {prose(13, 9)}",  # one word changed at the edge
        f"{prose(14, 50)} {' '.join(words[:30])}",  # half of it
        f"{other} {prose(15, 5)} {item}",
        prose(16, 500),
    ])
    got = found(dc.contaminated(docs, benchmark(spark, [item, other])))
    assert got == {(0, 0): 1.0, (1, 0): round(55 / 57, 3), (3, 0): 1.0, (3, 1): 1.0}
    kept = dc.drop_contaminated(docs, benchmark(spark, [item, other]))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 4]


def test_window_similarity_equals_that_of_all_windows(spark):
    items = [prose(i, 25) for i in range(4)]
    texts = []
    for i in range(12):  # items with i words cut off and others put there
        words = items[i % 4].split()
        texts.append(" ".join([prose(100 + i, 30), *words[i // 3 :], prose(200 + i, 30)]))

    def grams(words):
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}

    expected = {}
    for d, text in enumerate(texts):
        words = text.split()
        for n, item in enumerate(items):
            wanted = grams(item.split())
            best = max(len(w & wanted) / len(w | wanted) for k in range(len(words) - 24) if (w := grams(words[k : k + 25])))
            if best >= 0.8:
                expected[d, n] = round(best, 3)
    assert len(expected) > 6 and found(dc.contaminated(documents(spark, texts), benchmark(spark, items))) == expected


def test_short_odd_and_missing_items(spark):
    docs = documents(spark, ["say two words", "Two  words.", "two", *ODD_TEXTS])
    assert found(dc.contaminated(docs, benchmark(spark, ["two words", None, "", "?!"]))) == {(0, 0): 1.0, (1, 0): 1.0}
    assert found(dc.contaminated(docs, benchmark(spark, []))) == {}
    assert found(dc.contaminated(documents(spark, []), benchmark(spark, ["two words"]))) == {}


def test_rows_that_share_an_id_or_have_none_are_searched(spark):
    item = prose(1, 40)
    docs = spark.createDataFrame([(1, item), (1, "clean"), (None, f"{prose(2, 30)} {item}"), (None, "clean")], "doc_id long, text string")
    assert sorted((r.doc_id or 9, r.item_id) for r in dc.contaminated(docs, benchmark(spark, [item])).collect()) == [(1, 0), (9, 0)]
    kept = dc.drop_contaminated(docs, benchmark(spark, [item])).collect()
    assert sorted((r.doc_id or 9, r.text) for r in kept) == [(1, "clean"), (9, "clean")]
