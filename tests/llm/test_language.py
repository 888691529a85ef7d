"""Test language identification: held-out accuracy, posterior probabilities and edge cases."""

import random
import re
import zlib
from collections import Counter
from math import exp, log

import pyarrow as pa
import pytest

from flowtide.llm import language
from flowtide.llm.language import (
    CharacterNgrams,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from flowtide.llm.queries import language_id
from flowtide.llm.tables import read_documents
from tests.llm.corpus import make_documents_df, with_conflicting_columns, words
from tests.support import collect_sorted_rows

TRAINING_ROWS = [
    (1, "Abba, a cab!", "aa"),
    (2, "bab cc", "aa"),
    (3, "xyz cb Ünd", "zz"),
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(4, None, "no"), (5, "123", "no"), (6, "qqq", None)]
    return fit_language_model(
        make_documents_df(spark, TRAINING_ROWS + invalid_rows), CharacterNgrams(3)
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_predicts_language_of_held_out_documents(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = (
        language_id(spark, data_dir)
        .join(read_documents(spark, data_dir), "doc_id")
        .collect()
    )
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows
    )
    assert all(0 <= r.score <= 1 and (r.text or r.lang_pred == "und") for r in rows)
    is_correct = [
        r.lang_pred == r.lang for r in rows if r.held_out and r.lang and r.text
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    is_held_out = {n: zlib.crc32(str(n).encode()) % 4 == 2 for n in range(40)}
    rows = [
        (n, "zzz" if held_out else "abc", "leak" if held_out else "aa")
        for n, held_out in is_held_out.items()
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert {row.lang_pred for row in language_id(spark, str(tmp_path)).collect()} == {
        "aa"
    }


def test_posterior_matches_reference_naive_bayes(model):
    def extract_ngrams(text):
        padded = f" {' '.join(re.findall(r'[^\W\d]+', text.lower()))} "
        ngrams = [
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        ]
        return [ngram for ngram in ngrams if ngram != " "]

    counts = {"aa": Counter(), "zz": Counter()}
    for _, text, lang in TRAINING_ROWS:
        counts[lang].update(extract_ngrams(text))
    vocabulary = {*counts["aa"], *counts["zz"]}
    log_scores = {
        lang: log(prior)
        + sum(
            log(
                (counts[lang][ngram] + 0.1)
                / (counts[lang].total() + 0.1 * len(vocabulary))
            )
            / 3
            for ngram in extract_ngrams("CB,  ax q")
            if ngram in vocabulary
        )
        for lang, prior in (("aa", 2 / 3), ("zz", 1 / 3))
    }
    best_lang = max(log_scores, key=log_scores.get)
    posterior = exp(log_scores[best_lang]) / sum(map(exp, log_scores.values()))
    result = model.predict(pa.array(["abba", "CB,  ax q", "xyz"]))[1].as_py()
    assert result == {
        "lang_pred": best_lang,
        "score": pytest.approx(posterior, rel=1e-5),
    }


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (None, "abba"),
        (5, "xyz"),
        (5, "xyz"),
        (6, "中"),
    ]
    result = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    expected = [
        (None, "aa"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (5, "zz"),
        (5, "zz"),
        (6, "aa"),
    ]
    assert collect_sorted_rows(result.select("doc_id", "lang_pred")) == expected
    assert collect_sorted_rows(
        result.filter("lang_pred = 'und'").select("score").distinct()
    ) == [(0.0,)]


def test_scores_long_text_without_truncation(model, monkeypatch):
    monkeypatch.setattr(language, "_CELLS_SCORED_AT_ONCE", 1001)
    texts = pa.array(["cab", "abba " * 50_000 + "xyz " * 200_000, "bab"])
    assert model.predict(texts).field("lang_pred").to_pylist() == ["aa", "zz", "aa"]


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    docs = make_documents_df(spark, [(1, "same", "zz"), (2, "same", "aa")])
    tied_model = fit_language_model(docs)
    assert (
        collect_sorted_rows(
            identify_languages(docs, tied_model).select("lang_pred", "score")
        )
        == [("aa", 0.5)] * 2
    )
    assert filter_by_language_score(docs, tied_model).count() == 0


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_language_model(make_documents_df(spark, []))
    assert (
        identify_languages(make_documents_df(spark, {1: "abc"}), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_fits_many_languages_up_to_model_size_limit(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(n, " ".join(words(rng, 30)), f"l{n}") for n in range(40)]
    docs = make_documents_df(spark, rows, partitions=1)
    result = identify_languages(
        docs, fit_language_model(docs, CharacterNgrams(bucket_bits=14))
    )
    assert result.filter("lang = lang_pred").count() == 40
    monkeypatch.setattr(language, "MOST_MODEL_BYTES", 39 << 20)
    with pytest.raises(ValueError, match="39 languages"):
        fit_language_model(docs)
