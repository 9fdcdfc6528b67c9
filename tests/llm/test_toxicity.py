import random

from patentlens.llm import toxicity as tx
from tests.llm.corpus import ODD_TEXTS, documents, prose

INSULTS = ("rotter", "blighter", "scoundrel")  # stand-ins made up for the test


def labelled(spark, n):
    r = random.Random(2)
    texts = [prose(i, 40) + (" " + r.choice(INSULTS) + "! " if i % 4 == 0 else "") for i in range(n)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0), None) for i in range(n)], "doc_id long, toxic int, score double")
    return documents(spark, texts), labels


def test_learns_from_some_and_finds_the_others(spark):
    docs, labels = labelled(spark, 600)
    model = tx.train(docs, labels.where(~tx.held_out("doc_id")))
    assert len(model.index) < 2000
    unseen = tx.score_documents(docs, model).where(tx.held_out("doc_id")).collect()
    assert len(unseen) > 100 and all(r.predicted == (r.doc_id % 4 == 0) and 0 <= r.score <= 1 for r in unseen)
    kept = tx.drop_toxic(docs, model)
    assert kept.columns == docs.columns and all(r.doc_id % 4 for r in kept.collect())


def test_odd_texts_and_no_labels(spark):
    docs, labels = labelled(spark, 200)
    odd = tx.score_documents(documents(spark, ODD_TEXTS), tx.train(docs, labels))
    scores = {r.doc_id: r.score for r in odd.collect()}
    assert len(scores) == len(ODD_TEXTS) and scores[0] == scores[1] == scores[2]
    untrained = tx.train(docs, labels.limit(0))
    assert {r.predicted for r in tx.score_documents(docs, untrained).select("predicted").distinct().collect()} == {0}
    assert tx.score_documents(documents(spark, []), untrained).count() == 0
