"""Every stage of the corpus pipeline on its own, and all of them in a row."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the of and house river green walk was door night", "fr": "le la des maison rivière verte était dans porte nuit"}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with made-up documents and labels: texts of two languages, copies, short and empty ones."""
    rnd = random.Random(4)
    rows = [(0, None, None, None, None), (1, "", "en", "s", 0), (2, "12 34 " * 40, None, "s", 1), (3, "the house was green", "en", "s", 1)]
    for i in range(4, 304):
        lang = rnd.choice(list(WORDS))
        rows.append((i, " ".join(rnd.choices(WORDS[lang].split(), k=rnd.randrange(80, 160))), lang, "s", i))
    rows += [(1000 + i, rows[10][1] + " end" * (i % 2), "en", None, i) for i in range(50)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(4, 200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def kept(stage, spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    assert stage(spark, docs.limit(0), folder).count() == 0
    before = {tuple(r) for r in docs.collect()}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and before.issuperset(rows)
    return {r[0] for r in rows}


CLEAN = set(range(4, 304)) | set(range(1000, 1050))


def test_language_stage(spark, corpus):
    assert kept(pipeline.keep_known_languages, spark, corpus) == CLEAN | {3}


def test_quality_stage(spark, corpus):
    found = kept(pipeline.keep_good_quality, spark, corpus)
    assert found <= CLEAN | {2} and not found & {0, 1, 3}


def test_near_duplicate_stage(spark, corpus):
    assert kept(pipeline.keep_one_of_near_duplicates, spark, corpus) == {0, 1, 2, 3} | set(range(4, 304))


def test_all_stages_pack_what_is_kept(spark, corpus):
    found = pipeline.run(spark, corpus).collect()
    assert {r.doc_id for r in found} <= set(range(4, 304)) and len(found) > 100
    for doc in {r.doc_id for r in found}:
        pieces = sorted((r.start, r.length, r.doc_tokens) for r in found if r.doc_id == doc)
        assert sum(p[1] for p in pieces) == pieces[0][2] and pieces[0][0] == 0
