"""Tests for language identification on held-out texts and mixtures of known proportions, using synthetic languages."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spendlens.llm.language_id import (
    InferenceConfig,
    _maximise_likelihood,
    _fit_mixtures,
    _Segments,
    drop_undetermined,
    identify_languages,
    train,
)
from tests.factories import records, values
from tests.llm.corpora import EDGE_CASE_ROWS, assert_columns_preserved, documents, table

SYLLABLES = {
    "aa": "ka ti mo ne ra su an",
    "bb": "ber ein ung ne sch ü an",
    "cc": "eau oi que ne é ra on",
}


def generate_sentence(lang: str, n_words: int, seed: int = 0) -> str:
    rng = Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_labelled_table(rows):
    return table(
        lang=(pa.string(), (row[0] for row in rows)),
        text=(pa.string(), (row[1] for row in rows)),
    )


@pytest.fixture(scope="module")
def model():
    rows = [
        (lang, generate_sentence(lang, 100, seed))
        for lang, count in zip(SYLLABLES, (60, 10, 10))
        for seed in range(count)
    ]
    return train(
        make_labelled_table([*rows, (None, "unlabelled"), ("dd", None), ("ee", "123")])
    )


def test_identifies_short_held_out_texts_regardless_of_case(model):
    labels = [lang for lang in SYLLABLES for _ in range(100)]
    docs_df = documents(
        (doc_id, generate_sentence(lang, 6, 1000 + doc_id).upper())
        for doc_id, lang in enumerate(labels)
    )
    is_correct = [
        lang == labels[doc_id]
        for doc_id, lang in values(
            identify_languages(docs_df, model), "doc_id", "lang_pred"
        )
    ]
    assert model.languages == list(SYLLABLES) and sum(is_correct) >= 297


def test_mixture_matches_expected_languages_and_proportions(model):
    word_counts_by_doc = [
        {"aa": 30_000},
        {"bb": 300, "aa": 100},
        {"cc": 400, "aa": 300, "bb": 100},
        {"aa": 2000, "cc": 2},
    ]
    mixtures = [
        {
            lang: generate_sentence(lang, n_words, 999)
            for lang, n_words in word_counts.items()
        }
        for word_counts in word_counts_by_doc
    ]
    predictions_df = identify_languages(
        documents(
            enumerate(" ".join(text_by_lang.values()) for text_by_lang in mixtures)
        ),
        model,
    ).orderBy("doc_id")
    del mixtures[3]["cc"]
    for row, text_by_lang in zip(records(predictions_df.select("mixture")), mixtures):
        byte_sizes = [len(text.encode()) for text in text_by_lang.values()]
        assert [entry["lang"] for entry in row["mixture"]] == list(text_by_lang)
        expected_shares = [size / sum(byte_sizes) for size in byte_sizes]
        assert [entry["share"] for entry in row["mixture"]] == pytest.approx(
            expected_shares, abs=0.03
        )


def test_only_texts_without_letters_are_undetermined(model):
    docs_df = documents([*EDGE_CASE_ROWS, (1, "12 ½ — \U0001f600"), (2, "字")])
    rows = values(identify_languages(docs_df, model), "doc_id", "lang_pred", "score")
    assert [doc_id for doc_id, lang, score in rows if (lang, score) == ("und", 0)] == [
        None,
        1,
        901,
        902,
        903,
    ]
    assert (
        sum(lang in SYLLABLES and 0 < score <= 1 for _, lang, score in rows)
        == len(EDGE_CASE_ROWS) - 3
    )


def test_drops_documents_without_dominant_language(model):
    mixed_text = " ".join(generate_sentence(lang, 200) for lang in SYLLABLES)
    docs_df = documents(
        [
            (1, generate_sentence("bb", 50)),
            (2, mixed_text),
            (3, "404"),
            (4, None),
            (None, generate_sentence("cc", 3)),
        ]
    )
    filtered_df = drop_undetermined(docs_df, model)
    assert values(filtered_df, "doc_id") == [None, 1]
    assert_columns_preserved(filtered_df, docs_df)


def test_model_trained_without_labels_predicts_undetermined_and_drops_no_rows():
    docs_df = documents([(1, "some text")])
    empty_model = train(docs_df)
    assert values(identify_languages(docs_df, empty_model), "lang_pred", "score") == [
        ("und", 0)
    ]
    assert drop_undetermined(docs_df, empty_model).count() == 1


def test_breaks_ties_by_language_name_and_enforces_max_languages():
    training_df = make_labelled_table([("zz", "same text"), ("yy", "same text")])
    assert values(
        identify_languages(documents([(1, "same")]), train(training_df)), "lang_pred"
    ) == ["yy"]
    with pytest.raises(ValueError, match="more than 1 distinct"):
        train(training_df, max_languages=1)


def test_fitted_mixture_matches_grid_search(model):
    rng = Random(0)
    grid = (
        np.array(
            [shares for shares in product(range(101), repeat=3) if sum(shares) == 100]
        )
        / 100
    )
    for seed in range(40):
        text = " ".join(
            generate_sentence(lang, rng.choice([0, 1, 40, 150]) + (lang == "bb"), seed)
            for lang in SYLLABLES
        )
        segments = _Segments.of([text], model)
        log_likelihoods = np.log(grid @ segments.likelihoods)
        penalty = np.log(segments.sizes.sum())
        language_mask = (
            grid[
                np.argmax(
                    log_likelihoods.sum(axis=1)
                    - penalty * np.count_nonzero(grid, axis=1)
                )
            ]
            > 0
        )
        expected = grid[
            np.argmax(
                np.where(
                    ((grid > 0) == language_mask).all(axis=1),
                    log_likelihoods @ segments.sizes,
                    -np.inf,
                )
            )
        ]
        actual = _fit_mixtures(segments, InferenceConfig())[:, 0]
        assert (
            actual > 0
        ).tolist() == language_mask.tolist() and actual == pytest.approx(
            expected, abs=0.01
        )


def test_shares_converge_for_similar_languages():
    likelihoods = np.repeat([[1, 0.7, 1], [0.7, 1, 0.001]], [55, 45, 10], axis=1)
    shares, _ = _maximise_likelihood(
        _Segments(likelihoods, np.ones(110), np.array([100, 10])),
        np.ones((2, 2), bool),
        1e-6,
    )
    assert shares[0] == pytest.approx([47 / 60, 1], abs=0.001)
