import random

import corpus_pipeline
from tests.llm.corpus import prose


def test_each_stage_takes_effect(spark, scratch):
    item, r = prose(900, 40), random.Random(1)
    texts = [prose(i, 200) + (" scoundrel" if i % 5 == 0 else "") for i in range(300)]  # a stand-in insult, made up for the test
    texts += [texts[1], texts[2].replace(" ", "  "), prose(3, 4000), prose(3, 4000) + " end", f"{prose(5000, 30)} {item}", None]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {row.doc_id: bytes(row.bytes).decode() for row in corpus_pipeline.run(spark, scratch).collect()}
    assert kept == {i: texts[i] or "" for i in [*(i for i in range(300) if i % 5), 302, 305]}


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_tokens_run_one_python_step_at_a_time(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    found = corpus_pipeline.tokens(spark, docs, "")
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert [bytes(r.bytes) for r in found.collect()] == [b"some words"]
