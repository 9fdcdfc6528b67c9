import random

from patentlens.llm import importance_sampling as im
from tests.llm.corpus import ODD_TEXTS, documents, prose


def test_prefers_documents_like_the_target(spark):
    texts = [prose(i, 60) if i % 2 else " ".join(random.Random(i).choices(["zz", "%%", "qq!"], k=60)) for i in range(300)]
    good = spark.createDataFrame([(i,) for i in range(1, 60, 2)], "doc_id long")
    docs = documents(spark, texts)
    found = {r.doc_id for r in im.resample(docs, good, 0.5).collect()}
    assert found == set(range(1, 300, 2))
    assert {r.doc_id for r in im.resample(docs, good, 0.5).collect()} == found


def test_gumbel_keys_draw_by_weight(spark):
    keyed = spark.range(40_000).select((im.gumbel(im.F.col("id"), 3) + im.F.log(im.F.when(im.F.col("id") % 4 == 0, 3.0).otherwise(1.0))).alias("k"), "id")
    first = keyed.orderBy(im.F.desc("k")).limit(2000).where("id % 4 = 0").count()
    assert 880 < first < 1080  # a quarter of the rows with three times the weight: about half


def test_kth_largest_is_exact(spark, monkeypatch):
    monkeypatch.setattr(im, "MAX_COLLECTED_KEYS", 10)
    r = random.Random(1)
    values = [r.gauss(0, 1) ** 5 for _ in range(3000)] + [2.5] * 100
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 50, 1700, 3100):
        assert im.kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]
    assert im.kth_largest(df, "v", 3101) is None


def test_odd_texts_no_target_and_no_documents(spark):
    nobody = spark.createDataFrame([], "doc_id long")
    assert im.resample(documents(spark, ODD_TEXTS), nobody, 1.0).count() == len(ODD_TEXTS)
    assert im.resample(documents(spark, []), nobody).count() == 0
