import pytest

from corpus_pipeline import STAGES, distinct_documents, run, without_boilerplate
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def outcomes(spark, odd_documents):
    return {name: stage(spark, odd_documents, "") for name, stage in STAGES}


def test_stages_keep_columns_and_clean_documents(outcomes, odd_documents):
    kept = {name: sorted((r.doc_id or 0) for r in docs.collect()) for name, docs in list(outcomes.items())[:-1]}
    assert all(docs.columns == odd_documents.columns for docs in list(outcomes.values())[:-1])
    assert kept == {
        "language identification": [0, 1, 1, 2, 3, 7, 8, 9, 10],
        "line deduplication": [0, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10],
        "near-duplicate removal": [0, 1, 4, 5, 6, 7, 8, 9, 10],
        "secret removal": [0, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10],
    }


def test_stages_take_empty_tables(spark, odd_documents):
    assert [stage(spark, odd_documents.limit(0), "").count() for _, stage in STAGES] == [0] * len(STAGES)


def test_run_packs_what_the_stages_keep(spark, scratch):
    # Invented documents; the token is made up.
    rows = [(i, prose(i, 50) + '\npassword = "0123456789abc"', "en", "s", 1) for i in range(6)] + [(6, prose(0, 50), "en", "s", 1), (7, "123", "en", "s", 3)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    assert sorted(r.doc_id for r in run(spark, scratch).collect()) == [0, 1, 2, 3, 4, 5]


def test_one_of_many_copies_keeps_its_text(spark):
    article = "\n".join(prose(i, 12) for i in range(12))
    rows = [(i, article + f"\nread {i} times" * (i % 2), "s") for i in range(20)] + [(i, prose(i), "s") for i in range(20, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in distinct_documents(spark, without_boilerplate(spark, docs, ""), "").collect()}
    assert got == {0: article} | {i: t for i, t, _ in rows[20:]}


def test_documents_are_distinct_without_sound_ids(spark):
    a, b, c = prose(1), prose(2), prose(3)
    docs = spark.createDataFrame([(None, a), (None, a), (5, b), (5, c), (6, a), (None, None)], "doc_id long, text string")
    assert sorted(str(r.text) for r in distinct_documents(spark, docs, "").collect()) == sorted([a, b, c, "None"])
