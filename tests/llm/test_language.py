import pyarrow as pa
import pytest

from segmentlab.llm.language import UNDETERMINED, LanguageModel
from segmentlab.llm.ragged import Ragged
from segmentlab.operators.groups import create_local_table
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, generate_text

LANGUAGES = ("aa", "bb", "cc")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 200, lang), lang)
        for lang in LANGUAGES
        for seed in range(10)
    ]
    return LanguageModel.fit(
        create_local_table(spark, rows, "text string, lang string")
    )


def infer(model, *texts):
    predictions = model.infer(Ragged.from_arrow(pa.array(texts))).to_pylist()
    return [
        (pred["lang_pred"], pred["score"], dict(pred["languages"]))
        for pred in predictions
    ]


def test_identifies_unseen_monolingual_texts(model):
    for lang in LANGUAGES:
        texts = [
            generate_text(f"unseen {size}", size, lang).upper() for size in range(1, 60)
        ]
        assert infer(model, *texts) == [(lang, 1, {lang: 1})] * len(texts)


def test_estimates_language_proportions_in_mixed_text(model):
    text = " ".join(
        generate_text("mixed", *part) for part in [(60, "aa"), (210, "bb"), (30, "cc")]
    )
    [(lang, score, proportions)] = infer(model, text)
    assert (lang, score) == ("bb", proportions["bb"])
    assert proportions == pytest.approx({"aa": 0.2, "bb": 0.7, "cc": 0.1}, abs=0.02)


def test_estimates_proportions_of_three_languages_mixed_with_unknown_script(model):
    known_text = " ".join(
        generate_text("mixed", *part) for part in [(96, "aa"), (40, "bb"), (24, "cc")]
    )
    [(_, score, proportions)] = infer(model, f"{known_text} {'язык ' * 40}")
    assert proportions == pytest.approx({"aa": 0.48, "bb": 0.2, "cc": 0.12}, abs=0.01)
    assert score < 0.5


def test_language_count_is_limited_only_by_penalty(table):
    # Six synthetic languages with one word each.
    words = ["abc", "def", "ghi", "jkl", "mno", "pqr"]
    model = LanguageModel.fit(table("text string, lang string", *zip(words, words)))
    [(_, _, proportions)] = infer(model, " ".join(words * 20))
    assert proportions == pytest.approx(dict.fromkeys(words, 1 / 6), abs=0.01)


def test_single_foreign_word_does_not_add_a_language(model):
    [(_, _, proportions)] = infer(
        model, f"{generate_text(1, 300)} {generate_text(2, 1, 'bb')}"
    )
    assert proportions == {"aa": 1}


def test_unknown_script_does_not_count_toward_any_language(model):
    unknown_pred, mixed_pred = infer(
        model, "это совсем другой язык", f"{generate_text(1, 20)} {'язык ' * 20}"
    )
    assert unknown_pred[0] in LANGUAGES and unknown_pred[1:] == (0, {})
    assert mixed_pred[:2] == ("aa", pytest.approx(0.5, abs=0.01))


def test_batch_predictions_match_individual_predictions(model):
    texts = [
        f"{generate_text(seed, seed)} {generate_text(seed, 9, 'cc')}"
        for seed in range(20)
    ] + ["", "?", "a"]
    assert infer(model, *texts) == [infer(model, text)[0] for text in texts]


def test_filters_out_unrecognised_documents(model, documents):
    docs = documents(
        generate_text(1, 30), "123", None, "это другой язык", generate_text(2, 3, "bb")
    )
    recognised_df = model.keep_recognised(docs)
    assert recognised_df.columns == docs.columns and [
        row.doc_id for row in recognised_df.collect()
    ] == [0, 4]


def test_fit_rejects_too_many_languages(odd_docs):
    with pytest.raises(ValueError, match="more than 2"):
        LanguageModel.fit(odd_docs, max_languages=2)


def test_edge_case_rows(odd_docs, model):
    assert LanguageModel.fit(odd_docs).languages == LANGUAGES
    rows = model.identify(odd_docs.withColumn("score", odd_docs.lang)).collect()
    assert len(rows) == 15 and all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    undetermined = {
        (row.doc_id, row.score) for row in rows if row.lang_pred == UNDETERMINED
    }
    assert undetermined == {(3, 0), (4, 0), (5, 0), (9, 0), (None, 0)}
    assert {(row.doc_id, row.lang_pred) for row in rows} >= {
        (1, "aa"),
        (6, "aa"),
        (8, "bb"),
    }


def test_empty_table(no_docs, documents):
    untrained_model = LanguageModel.fit(no_docs)
    assert untrained_model.identify(no_docs).collect() == []
    assert (
        untrained_model.identify(documents("some words")).first().lang_pred
        == UNDETERMINED
    )
