"""Every stage of the corpus pipeline on small invented documents, odd rows included."""

import random

import pytest

import corpus_pipeline as pipeline

CHANCE = random.Random(2)
WORDS = [f"w{i}" for i in range(3000)]
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, n_words int, own_id string, component_id int, quality int"


def text(words=60):
    return " ".join(CHANCE.choice(WORDS) for _ in range(words))


def table(spark, rows):
    """Documents (id, text) whose further columns have the names of the operators' own."""
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), f"k{n}", n, "o", -1, 3) for n, (i, t) in enumerate(rows)], COLUMNS)


def test_one_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (text() for _ in range(4))
    docs = table(spark, [(5, a), (3, a), (5, b), (5, b), (None, c), (None, c), (None, a), (7, d), (8, None), (9, "")])
    kept = pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.schema == docs.schema
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(3, a), (5, b), (0, c), (7, d), (8, "")])


def test_rows_without_an_id_are_separate_documents(spark):
    shared = text(30)
    rows = [(None, f"{text(5)} {shared}"), (None, f"{text(8)} {shared} tail"), (4, f"first {shared}"), (4, f"again {shared} end"), (6, "a  b"), (7, None)]
    docs = table(spark, rows)
    cut = pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns
    found = {r.n_words: r for r in cut.collect()}
    assert len(found) == len(rows) and all(r.kept == f"k{n}" and r.n_chars == len(r.text) for n, r in found.items())
    assert sum(shared in r.text for r in found.values()) == 1 and any(shared in found[n].text for n in (2, 3))
    assert found[0].text == " ".join(rows[0][1].split()[:5]) and found[4].text == "a  b" and found[5].text == ""


@pytest.fixture
def labelled(spark, tmp_path):
    good = [(i, ". ".join(text(9).capitalize() for _ in range(6)) + ".") for i in range(150)]
    bad = [(1000 + i, "".join(CHANCE.choice("#$%^&*~|<>0123456789") for _ in range(400))) for i in range(150)]
    docs = table(spark, [*good, *bad, (None, good[0][1]), (0, good[0][1])])
    labels = spark.createDataFrame([(i, int(i < 1000), 0) for i, _ in good + bad], "doc_id bigint, quality int, toxic int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_bad_texts_go_and_the_rest_is_packed_whole(spark, labelled):
    docs = spark.read.parquet(f"{labelled}/documents.parquet")
    kept = pipeline.keep_good_text(spark, docs, labelled)
    assert kept.schema == docs.schema
    ids = [r.doc_id for r in kept.collect()]
    assert None in ids and sum(i is not None and i < 1000 for i in ids) >= 145 and sum(i is not None and i >= 1000 for i in ids) <= 5
    pieces = pipeline.run(spark, labelled).collect()
    assert len({r.doc_id for r in pieces}) == len(pieces) and None not in {r.doc_id for r in pieces}
    filled = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048


def test_empty_tables_pass_every_stage(spark, labelled):
    docs = spark.read.parquet(f"{labelled}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, labelled).collect() == []
