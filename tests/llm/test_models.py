import itertools

import numpy as np
import pytest

from meterline.llm.jobs import document_languages, document_toxicity, tokenizer_file
from meterline.llm.language import identify_languages, learn_languages
from meterline.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from meterline.llm.toxicity import learn_toxicity, score_toxicity
from meterline.sources.tables import read_table
from tests.conftest import data_root

MODEL = tokenizer_file("piece_bpe_32k.model")


def test_languages_held_out(spark):
    folder = f"{data_root()}/sf0.01"
    found = document_languages(spark, folder).join(read_table(spark, folder, "documents"), "doc_id").where("held_out")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()


def test_languages_of_odd_documents(odd_documents):
    got = {r.doc_id: r for r in identify_languages(odd_documents, learn_languages(odd_documents)).collect()}
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (4, 5, 6))
    assert got[8].lang_pred == "en" and got[8].score > 0.9
    nothing = learn_languages(odd_documents.limit(0))
    assert {r.lang_pred for r in identify_languages(odd_documents, nothing).collect()} == {"und"}


def test_many_languages(spark):
    names = [chr(97 + i) * 4 for i in range(20)]
    docs = spark.createDataFrame([(f"{n} {n}{n} {n}", n) for n in names], "text string, lang string")
    assert all(r.lang_pred == r.lang for r in identify_languages(docs, learn_languages(docs)).collect())


def test_toxicity_held_out(spark):
    folder = f"{data_root()}/sf0.1"
    found = document_toxicity(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").where("held_out")
    hits, wrong, all_toxic = found.selectExpr("count_if(predicted = 1 and toxic = 1)", "count_if(predicted = 1 and toxic = 0)", "count_if(toxic = 1)").first()
    assert hits >= 0.75 * all_toxic and hits >= 0.85 * (hits + wrong)


def test_toxicity_sees_through_spelling(spark):
    # Invented texts with one mild insult, in spellings that training never shows.
    texts = [(i, f"what a {w} day number{i} it was", int(w != "lovely")) for i, w in enumerate(["nitwit", "nitwits", "nitwitted", "lovely", "lovely", "lovely"] * 30)]
    docs = spark.createDataFrame(texts, "doc_id int, text string, toxic int")
    model = learn_toxicity(docs, docs.select("doc_id", "toxic"))
    new = spark.createDataFrame([("such nitwitz here " + "calm " * 500,), ("such lovely people here",)], "text string")
    assert [r.predicted for r in score_toxicity(new, model).collect()] == [1, 0]


def test_toxicity_of_odd_documents(spark, odd_documents, odd_rows):
    model = learn_toxicity(odd_documents, spark.createDataFrame([(1, 1), (3, None), (None, 1), (8, 0)], "doc_id long, toxic int"))
    rows = score_toxicity(odd_documents, model).collect()
    assert len(rows) == len(odd_rows) and all(0 <= r.score <= 1 for r in rows)
    empty = learn_toxicity(odd_documents.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(odd_documents, empty).count() == len(odd_rows)


def test_pieces_equal_the_model_library(spark, odd_documents, odd_rows):
    encoder = PieceEncoder(MODEL)
    texts = [t for _, t, *_ in odd_rows] + [r.text for r in read_table(spark, f"{data_root()}/sf0.001", "documents").collect()]
    texts += ["  two  spaces\n\ttab ▁ ", "a" * 300, "日本語 ½ ﬁ 🙂\x00"]
    assert [None if ids is None else ids.tolist() for ids in encoder.encode(texts)] == [None if t is None else encoder.model.encode(t) for t in texts]
    rows = decode_pieces(encode_pieces(odd_documents, MODEL), MODEL).collect()
    assert all(r.decoded == r.text for r in rows) and len(rows) == len(odd_rows)
    assert encode_pieces(odd_documents.limit(0), MODEL).count() == 0


@pytest.mark.parametrize("word", ["▁hello", "▁the", "▁unseen", "abcab"])
def test_scores_give_the_best_segmentation(word):
    encoder = PieceEncoder(MODEL, merges=False)
    best = None
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]
        parts = [word[a:b] for a, b in zip([0, *ends], ends)]
        if all(p in encoder.scores for p in parts):
            total = sum(encoder.scores[p] for p in parts)
            best = max(best or (total, parts), (total, parts))
    (_, got), = encoder.segment([word])
    parts = [encoder.model.id_to_piece(i) for i in np.frombuffer(got, np.int32).tolist()]
    assert "".join(parts) == word and sum(encoder.scores[p] for p in parts) == best[0]
