"""Stages of corpus preparation on odd rows; all texts are made up for the tests."""

import os

import corpus_pipeline

EXTRA = ["score", "lang_pred", "found", "others", "row", "certain", "spans", "accepted"]


def test_one_of_each_group_stays(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text, "a"), (1, text, "a"), (2, text.upper(), "b"), (None, text, "c"), (3, "another text", None), (4, None, "d"), (5, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sum((r["text"] or "").lower() == text for r in kept.collect()) == 1
    assert {r["doc_id"] for r in kept.collect()} >= {3, 4, 5} and kept.count() == 4


def test_stages_hand_on_other_columns(spark, tmp_path):
    english = "the cat sat on the mat and looked out of the window at number"
    german = "die Katze sitzt auf der Matte und schaut aus dem Fenster zur Nummer"
    leaked = "which of these seven planets has the largest number of known moons"
    texts = [(i, f"{words} {i} " * 3, lang) for i, (words, lang) in enumerate([(english, "en"), (german, "de")] * 20)]
    texts += [(90, f"{english} ninety. {leaked}", None), (91, f"{english} write to a@b.co", "en"), (92, None, "en"), (None, "", None), (93, "12 34", None)]
    rows = [(i, text, lang, None if text is None else len(text), *EXTRA) for i, text, lang in texts]
    schema = "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([("q1", leaked)], "item_id string, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), schema)
    found = {r["doc_id"]: r for r in docs.collect()}
    assert all(r[c] == c for r in found.values() for c in EXTRA)
    assert found[90]["lang"] == "en" and "planets" not in found[90]["text"] and "ninety" in found[90]["text"]
    assert found[91]["text"].endswith("write to <email>") and found[91]["n_chars"] == len(found[91]["text"])
    assert not found.keys() & {92, None, 93}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == found.keys()
