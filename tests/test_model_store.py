"""Choosing the served model from a term table, and loading saved pipelines."""

import pytest
from latewing.sources import model_store as MS


def _terms(spark, models):
    rows = []
    for model_id, path, published in models:
        rows.append((model_id, path, published, "intercept", None, None, None, None, 0.1))
        rows.append((model_id, path, published, "category", "AIRLINE", "AA", None, None, 0.2))
    return spark.createDataFrame(rows, MS.TERMS_SCHEMA)


def test_published_model_wins(spark):
    terms = _terms(spark, [(1, "a", False), (2, "b", True), (3, "c", False)])
    choice = MS.choose_served_model(terms)
    assert (choice.model_id, choice.model_path, choice.terms) == (2, "b", 2)


def test_latest_unpublished_otherwise(spark):
    terms = _terms(spark, [(1, "a", False), (3, "c", False)])
    assert MS.choose_served_model(terms).model_id == 3


def test_no_model_names_every_place(spark):
    empty = spark.createDataFrame([], MS.TERMS_SCHEMA)
    with pytest.raises(MS.ModelNotFoundError, match="store/pub.*store/latest"):
        MS.choose_served_model(empty, ["store/pub", "store/latest"])


def test_stored_terms_are_replaced_per_model(spark, tmp_path):
    def terms(model_id, weight):
        row = {f.name: None for f in MS.TERMS_SCHEMA.fields}
        row |= {"model_id": model_id, "model_path": "m", "published": False, "term": "intercept", "weight": weight}
        return spark.createDataFrame([tuple(row.values())], MS.TERMS_SCHEMA)

    path = str(tmp_path / "terms")
    for model_id, weight in ((1, 0.5), (2, 0.7), (1, 0.9)):
        MS.write_terms(terms(model_id, weight), path)
    assert {(r["model_id"], r["weight"]) for r in MS.read_terms(spark, path).collect()} == {(1, 0.9), (2, 0.7)}
    assert MS.read_terms(spark, path).count() == 2


def test_publishing_keeps_every_term(spark, tmp_path):
    path = str(tmp_path / "store")
    terms = _terms(spark, [(1, "a", True), (2, "b", False)])
    mixed = terms.withColumn("published", (terms["model_id"] == 1) | (terms["term"] == "intercept"))
    MS.write_terms(mixed, path)
    files = sorted((p.name, p.stat().st_mtime_ns) for p in tmp_path.rglob("*.parquet"))
    assert MS.publish_latest(spark, path) == 2
    assert {(r["model_id"], r["published"], r["terms"]) for r in MS.models(MS.read_terms(spark, path)).collect()} == {(1, False, 2), (2, True, 2)}
    assert sorted((p.name, p.stat().st_mtime_ns) for p in tmp_path.rglob("*.parquet")) == files


def test_a_stop_at_any_point_leaves_the_served_model(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    MS.write_terms(_terms(spark, [(1, "a", True)]), path)
    reader = MS.read_terms(spark, path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(MS.small_files, "create_text", stop)
        for change in (lambda: MS.write_terms(_terms(spark, [(1, "new", True), (3, "c", True)]), path), lambda: MS.publish_latest(spark, path)):
            with pytest.raises(KeyboardInterrupt):
                change()
            assert MS.choose_served_model(MS.read_terms(spark, path)).model_path == "a"
    MS.write_terms(_terms(spark, [(1, "new", False)]), path)
    assert reader.first()["model_path"] == "a"  # a job that began before goes on with the earlier terms


def test_writers_at_the_same_time_both_count(spark, tmp_path, monkeypatch):
    path, create = str(tmp_path / "store"), MS.small_files.create_text
    MS.write_terms(_terms(spark, [(1, "a", False)]), path)

    def overtaken(spark, place, text):
        monkeypatch.setattr(MS.small_files, "create_text", create)
        MS.write_terms(_terms(spark, [(2, "b", False)]), path)
        return create(spark, place, text)

    monkeypatch.setattr(MS.small_files, "create_text", overtaken)
    assert MS.publish_latest(spark, path) == 2
    assert MS.read_manifest(spark, path).version == 3


def test_small_files_are_replaced_whole(spark, tmp_path):
    path = str(tmp_path / "new" / "note.json")
    MS.small_files.replace_text(spark, path, "é" * 10_000)
    MS.small_files.replace_text(spark, path, "two")
    assert MS.small_files.read_text(spark, path) == "two"
    assert not MS.small_files.create_text(spark, path, "three")
    assert MS.small_files.file_names(spark, str(tmp_path / "new")) == ["note.json"]
    assert [p.name for p in (tmp_path / "new").iterdir() if not p.name.endswith(".crc")] == ["note.json"]
    assert MS.small_files.file_names(spark, str(tmp_path / "none")) == []
