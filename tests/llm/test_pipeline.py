"""The corpus pipeline's stages on a small made-up corpus with odd rows."""

import random

import corpus_pipeline


def test_stages_on_odd_rows(spark, tmp_path):
    """Invented prose and shouting, copies, nulls, blanks and clashing columns."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(200):
        text = " ".join("".join(rng.choices(["ta", "re", "lo", "in"], k=3)) for _ in range(40))
        rows.append((i, text if i % 4 else text.upper() + "!!", "en", f"s{i % 3}", 1, "x"))
        labels.append((i, int(i % 4 > 0)))
    rows += [(300 + i, rows[i][1], None, None, None, "x") for i in range(1, 4)]
    rows += [(400, None, None, None, None, None), (401, "", "en", "s1", 0, None), (None, rows[5][1] + " more", "en", "s1", 1, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, hash string, score string, predicted string, `meta.lang` string"
    rows = [(*r, "s", "p", "m") for r in rows]
    names = spark.createDataFrame([], schema).columns
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == names
        assert {tuple(r) for r in docs.select("score", "predicted", "`meta.lang`").distinct().collect()} == {("s", "p", "m")}
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert not kept[0] & set(range(0, 200, 4)) and len(kept[0] & set(range(200))) >= 145
    assert not kept[1] & {301, 302, 303}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert packed.where("piece = 0").count() == docs.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), str(tmp_path)).count() == 0
