"""The corpus pipeline stage by stage on made-up documents."""

import corpus_pipeline
from tests.llm.texts import prose


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    clean = {i: f"id{i} " + " ".join(f"u{i}v{k}" for k in range(60)) + " " + prose(i, 60) for i in range(60)}
    item = " ".join(f"exam{k}" for k in range(20))
    texts = clean | {
        100: clean[1], 101: clean[2] + " more", 102: clean[3] + " " + item.upper(), 103: "too short", 104: "again and again and " * 30, 105: None,
    } | {200 + i: prose(i, 80).upper().replace(" ", "$$$ ") for i in range(40)}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id < 200) quality").where("doc_id < 60 or doc_id >= 200").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == sorted(clean)
    assert all(r.n_tokens * 4 == len(r.ids) > 0 for r in got)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_repeated_rows_stay_once(spark, tmp_path):
    # Made up: one row twice, one id with two texts, two rows without an id.
    rows = [(1, prose(1, 50)), (1, prose(1, 50)), (2, prose(2, 50)), (2, prose(3, 50)), (3, prose(1, 50)), (None, prose(4, 50)), (None, prose(4, 50)), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, str(tmp_path)).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "2", "2", "4", "None", "None"]
