"""All stages of the corpus pipeline on small tables. The texts and the mail address are made up."""

import random

import corpus_pipeline

_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _run(spark, folder, rows):
    spark.createDataFrame(rows, _SCHEMA).write.parquet(f"{folder}/documents.parquet")
    item = " ".join(f"asked{i}" for i in range(20))
    spark.createDataFrame([(1, item), (None, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return item, corpus_pipeline.run(spark, folder)


def test_stages_keep_clean_documents_and_drop_the_others(spark, scratch):
    rng = random.Random(2)
    texts = [" ".join(f"word{rng.randrange(5000)}" for _ in range(60)) for _ in range(12)]
    rows = [(i, t, "en", None if i % 4 == 0 else "web", len(t)) for i, t in enumerate(texts)]
    item = " ".join(f"asked{i}" for i in range(20))
    rows += [
        (20, texts[1] + " more", "en", "web", None), (21, "too short", None, "web", 9), (22, None, None, None, None), (23, "", "en", "web", 0),
        (24, texts[2][:200] + " " + item, "en", "web", None), (None, texts[3][::-1], "en", "web", None),
        (25, " ".join(reversed(texts[4].split())) + " write to kim.lee@mail.example.com", "en", "web", None), rows[5],
    ]
    _, mixed = _run(spark, scratch, rows)
    found = mixed.collect()
    assert mixed.columns == [*(f.split()[0] for f in _SCHEMA.split(", ")), "n_words", "copies"]
    kept = {r.doc_id for r in found}
    assert kept <= {*range(12), 25, None} and len(kept) >= 10
    assert all(r.copies in (1, 2) and (r.n_chars is None or r.n_chars == len(r.text)) for r in found)
    assert not any("kim.lee@" in r.text or "asked3" in r.text for r in found)


def test_no_documents_give_none(spark, scratch):
    assert _run(spark, scratch, [])[1].count() == 0
