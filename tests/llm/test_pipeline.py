"""The whole document pipeline, on a corpus made up for the test."""

import os
import random

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    rnd = random.Random(6)
    words = ["".join(rnd.choices("abcdefghij", k=rnd.randint(2, 8))) for _ in range(500)]
    plain = [". ".join(" ".join(rnd.choices(words, k=12)).capitalize() for _ in range(6)) + "." for _ in range(200)]
    # Junk that is made up for the test.
    junk = ["\n".join("$$$ %%% | | !! " + " ".join(rnd.choices("#@|~", k=20)) for _ in range(6)) for _ in range(100)]
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(plain + junk)]
    rows += [(1000 + i, t, "en", "s1", len(t)) for i, t in enumerate(plain[:50])]  # copies
    rows += [(2000, None, None, None, None), (2001, "", "en", "s0", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = [docs]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, kept[-1], str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        kept.append(spark.read.parquet(f"{tmp_path}/{number}"))
    good, single, mixed, packed = kept[1:]
    ids = lambda table: sorted(r["doc_id"] for r in table.select("doc_id").collect())
    assert good.columns == single.columns == mixed.columns == docs.columns
    assert not set(range(200, 300)) & set(ids(good)) and set(range(200)) | set(range(1000, 1050)) <= set(ids(good))
    assert [i for i in ids(single) if i < 2000] == list(range(200))
    assert set(ids(mixed)) <= set(ids(single)) and len(ids(mixed)) > 100
    assert packed.where("piece = 0").count() == mixed.count()
    whole = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(whole.select("doc_id", "piece", "ids_crc32").collect()) == sorted(packed.select("doc_id", "piece", "ids_crc32").collect())


def test_empty_tables_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
