"""The corpus pipeline over a small table with planted rows."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rnd = random.Random(9)
    prose = lambda n: " ".join(rnd.choice(["the", "of", "and", "in", "to"]) if rnd.random() < 0.4 else f"word{rnd.randrange(900)}" for _ in range(n))
    item, twin = prose(40) + ".", prose(200)
    rows = [(i, prose(rnd.randrange(40, 200)), "en", rnd.choice("abb"), 5) for i in range(1, 301)]
    rows += [(400, twin, "en", "a", 5), (401, twin, "en", "b", 5), (401, twin, "en", "b", 5), (500, "too short", "en", "a", 5), (501, prose(50) + " " + item, "en", "a", 5), (502, None, None, None, None), (None, prose(60), "en", None, 5), (None, prose(70), "en", None, 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, ids = documents, []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
        ids.append(sorted(r.doc_id or -1 for r in docs.select("doc_id").collect()))
    assert {500, 502} & set(ids[0]) == set() and ids[0].count(-1) == 2 and len(ids[0]) == 306
    assert 400 in ids[1] and 401 not in ids[1] and len(ids[1]) == len(ids[0]) - 2
    assert set(ids[1]) - set(ids[2]) == {501}
    assert len(set(ids[3])) > 100 and max(map(ids[3].count, set(ids[3]) - {-1})) <= 2
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(ids[3])
