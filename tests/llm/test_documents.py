"""Document operators against plain computations, on texts made up for the tests, odd rows included."""

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from latewing.llm import corpus, imatch, licenses, mixing, neighbours, packing, quality_crf, sharding, simhash

DOCS = "doc_id long, text string, source string, component string"


def _texts(n=120, seed=4):
    rnd = random.Random(seed)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 7))) for _ in range(300)]
    return [" ".join(rnd.choices(words, k=rnd.randint(1, 80))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts()
    rows = [(i, t, f"s{i % 3}", "x") for i, t in enumerate(texts)]
    rows += [(200 + i, t + " tail", None, None) for i, t in enumerate(texts[:20])]  # near copies
    rows += [(300, None, "s0", "x"), (301, "", "s0", "x"), (302, " \n ", None, "x"), (303, "word " * 60_000, "s1", "x")]
    rows += [(None, "no id", "s1", "x"), (5, texts[5], "s2", "x")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def _components(prints, max_bits):
    lab = dict(prints)
    ids, comp = sorted(lab), {i: i for i in lab}
    changed = True
    while changed:
        changed = False
        for a in ids:
            low = min(comp[b] for b in ids if (lab[a] ^ lab[b]).bit_count() <= max_bits)
            if low < comp[a]:
                comp[a], changed = low, True
    return comp


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_near_duplicate_groups(spark, docs, none, max_bits, monkeypatch):
    rows = docs.where("doc_id IS NOT NULL").distinct()
    prints = {r["doc_id"]: simhash.fingerprint((r["text"] or "").encode(), 3) for r in rows.collect()}
    want = _components(prints, max_bits)
    for limit in (64, 2):  # the second sends most groups the way of crowded ones
        monkeypatch.setattr(simhash, "PAIRWISE_LIMIT", limit)
        got = simhash.near_duplicates(docs, 3, max_bits).where("id IS NOT NULL").collect()
        assert {r["id"]: r["component"] for r in got} == want and len(got) == docs.count() - 1
    kept = simhash.keep_one_each(docs, 3, max_bits)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(want.values()))
    assert simhash.near_duplicates(none).count() == 0


def test_poisson_copies(spark, docs, none):
    many = spark.range(60_000).selectExpr("id AS doc_id", "'abcd' AS text", "if(id % 3 = 0, 'a', 'b') AS source", "1 AS copy_no")
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(many, weights, seed=5)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["a"] / 45_000 - 1) < 0.03 and abs(counts["b"] / 15_000 - 1) < 0.03
    again = mixing.mix_sources(many.repartition(7), weights, seed=5)
    assert again.exceptAll(mixed).isEmpty() and mixed.exceptAll(again).isEmpty()
    assert mixing.mix_sources(docs).columns == [*docs.columns, "copy_no"] and mixing.mix_sources(none).count() == 0


@pytest.mark.parametrize("rate", [0.0, 3.0, 16.0, 40.0, 100.0])
def test_copies_vary_as_much_as_their_mean(spark, rate):
    copies = mixing.poisson_copies(F.lit(rate), F.col("id"), seed=3).alias("n")
    mean, variance = spark.range(20_000).select(copies).selectExpr("avg(n)", "var_pop(n)").first()
    assert abs(mean - rate) <= 0.03 * rate and abs(variance - rate) <= 0.06 * rate


def test_quality_is_learned(spark, docs):
    rnd = random.Random(1)
    plain = [t.capitalize() + "." for t in _texts(160, 7)]
    junk = ["\n".join(" ".join(w + rnd.choice(["$$$", "%%%"]) for w in t.split()) for t in plain[i : i + 2]) for i in range(160)]
    model = quality_crf.fit(plain[:100] + junk[:100], [1] * 100 + [0] * 100)
    scores = quality_crf.scores(model, [quality_crf.document_features(t) for t in plain[100:] + junk[100:]])
    assert (scores[:60] > 0.5).mean() > 0.95 and (scores[60:] < 0.5).mean() > 0.95
    got = docs.select(quality_crf.quality_score(model, docs["text"]).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in got)
    assert quality_crf.fit([], []).slope == 0


def test_quality_is_learned_from_whole_texts(spark):
    # Long documents that differ in their last lines alone; the junk is made up for the test.
    start = "\n".join(["Plain words of a story go on here."] * 700)
    texts = [start + "\n" + ("$$$ %%% | | !!\n" * 300 if i % 2 else "And so it ends.") for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(20)], "doc_id long, quality int")
    got = quality_crf.train(docs, labels)
    whole = quality_crf.fit(texts, [1 - i % 2 for i in range(20)])
    assert abs(got.emission - whole.emission).max() < 1e-9 and abs(got.slope - whole.slope) < 1e-6


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_tokens_of_texts_that_fast_encoders_refuse(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer, encode = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), packing.load_encoder(f"{folder}/byte_bpe_50k.tiktoken")
    texts = [" " * 2_000_000, "a" + " \n\t" * 500_000 + "b", "one<|endoftext|>two <|endoftext|>", "<|endof", "x" + " " * 999 + "y", "x" + "\u00a0" * 1001]
    for text in texts:
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids
    assert 50256 in encode(texts[2]) and 50256 not in encode(texts[3])
    pieces = packing.token_pieces(spark.createDataFrame([(1, texts[0])], "doc_id long, text string"), f"{folder}/byte_bpe_50k.tiktoken")
    assert pieces.agg(F.sum("length")).first()[0] == len(encode(texts[0])) + 1


def test_packing_round_trip(spark, docs, none):
    import numpy as np
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    got = packing.pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", capacity=128, open_bins=8).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    places = {}
    for r in got:
        ids = np.array(tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [0], "<u4") if r["piece"] < 3 else None
        if ids is not None:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
        assert r["piece"] == 0 or r["length"] == 128
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 128
    assert packing.pack_documents(none, f"{folder}/byte_bpe_50k.tiktoken").count() == 0


def test_next_row_and_fingerprints(spark, docs, none):
    rows = docs.select("doc_id", "text").where("doc_id IS NOT NULL").distinct()
    got = {r["doc_id"]: r["next_doc_id"] for r in neighbours.with_next(rows, "doc_id", "text").collect()}
    ids = sorted(got, reverse=True)
    assert got == dict(zip(ids, ids[1:] + ids[:1]))
    found = imatch.fingerprints(rows, rows, {"text": "print"}).collect()
    texts = {r["doc_id"]: r["text"] for r in rows.collect()}
    prints = {r["doc_id"]: tuple(r["print"]) for r in found}
    assert prints[300] == prints[301] and len(prints) == len(texts)
    assert len({prints[i] for i in range(100)}) == len({frozenset(texts[i].split()) for i in range(100)})
    assert neighbours.with_next(none, "doc_id", "text").count() == 0


def test_every_document_keeps_a_row(spark, tmp_path):
    rows = [(1, "one text"), (2, "another text"), (None, "no id"), (None, "no id"), (None, "no id"), (4, "last text"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus.document_fingerprints(spark, str(tmp_path)).collect()
    assert sorted(str(r["doc_id"]) for r in got) == sorted(str(i) for i, _ in rows)
    assert all(r["near_next"] is not None for r in got)


@pytest.mark.parametrize("limit", [500, 4000, 10**9])
def test_shards_fit_their_limit(spark, docs, none, limit):
    same = spark.createDataFrame([(7, "abcdefghij")] * 300, "doc_id long, text string")
    for table in (docs, same):
        got = sharding.assign_shards(table, limit).toPandas()
        assert len(got) == table.count()
        sizes = got.groupby("shard")["bytes"].agg(["sum", "count"])
        assert ((sizes["sum"] <= limit) | (sizes["count"] == 1)).all()
        assert (got["shard_bytes"] == got["shard"].map(sizes["sum"])).all()
        names = sorted(sizes.index)
        assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(none, limit).count() == 0


def test_misspelt_notice_before_a_better_one():
    # The misspellings are made up for the test.
    misspelt, exact = "licensd under teh gnu general public license version 3", "licensed under the gnu general public license version 2"
    found = lambda *notices: [label for _, _, label, _, _ in licenses.fuzzy_notices(" ".join(notices))]
    assert found(misspelt, exact) == ["gpl-3", "gpl-2"]
    assert found(misspelt, misspelt, exact, misspelt) == ["gpl-3", "gpl-3", "gpl-2", "gpl-3"]


def test_words_that_tell_licenses_apart_are_exact():
    found = lambda text: [label for _, _, label, _, _ in licenses.fuzzy_notices(text)]
    assert found("licensed under cc by nd 4 0") == found("released under the mpl license") == []
    assert found("licensed under the gnu general public license version 1") == found("licensed under the apache license version 1 1") == []
    assert found("licensd under cc by 3 0") == ["cc-by"] and found("licensed undr the gnu genral public license version 3") == ["gpl-3"]


def test_notices_in_a_row_are_all_found():
    # The misspellings are made up for the test.
    count = 2000
    words, phrases, notices = licenses.scan("licensd under teh gnu general public license version 3 cc by nc " * count)
    assert words == 12 * count
    assert [p[0] for p in phrases] == list(range(9, 12 * count, 12))
    assert [n[0] for n in notices if n[2] == "gpl-3"] == list(range(0, 12 * count, 12))


def test_license_notices(spark):
    texts = [
        "x Released under the MIT License. y", "Released undr the MIT Licence", "licensed under CC BY-NC 4.0",
        "This work is licensed under the GNU General Public License, version 3.", "under a permit", None, "", "é Übung 9",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r for r in licenses.scan_licenses(rows).collect()}
    labels = lambda i, k: [m["label"] for m in got[i][k]]
    assert labels(0, "phrases") == ["mit"] and got[0]["phrases"][0]["first_word"] == 2
    assert labels(1, "phrases") == [] and labels(1, "notices") == ["mit"] and got[1]["notices"][0]["edits"] > 0
    assert labels(2, "phrases") == ["cc-by-nc"] and labels(3, "notices") == ["gpl-3"]
    assert [got[i]["n_words"] for i in (4, 5, 6, 7)] == [3, 0, 0, 3] and not any(got[i]["notices"] for i in (4, 5, 6, 7))
