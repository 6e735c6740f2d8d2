"""Tests for language ID, toxicity and language model scoring on synthetic held-out texts."""

import random

import numpy as np
import pytest

from barmill.llm import language_model
from barmill.llm.language_id import fit_language_classifier, identify_languages
from barmill.llm.language_model import fit_language_model, score_texts
from barmill.llm.log_bilinear import LogBilinear
from barmill.llm.sampling import balanced_sample
from barmill.llm.toxicity import fit_toxicity_classifier, score_toxicity
from tests.helpers import make_df
from tests.llm.brute_force import unigram_scores
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_random_text, results

# Synthetic languages and insults. The languages share most of their syllables.
SYLLABLES = {"aa": "ka lo mi tu ren", "bb": "ka lo mi tu sch", "cc": "ka lo mi ré ña"}
INSULTS = ["grumpkin", "snarfle", "blorthead"]
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_language_text(lang, seed, words):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def make_language_df(spark, seeds, words):
    langs = ((seed, list(SYLLABLES)[seed % 3]) for seed in seeds)
    return make_df(
        spark,
        LABELLED_SCHEMA,
        [(n, make_language_text(lang, n, words), lang) for n, lang in langs],
    )


def make_comment(seed, is_toxic):
    insult = random.Random(seed).choice(INSULTS).upper() + "!" if is_toxic else ""
    return f"{make_random_text(seed, seed % 90, 400)} {insult} {make_random_text(-seed, 20, 400)}"


def make_sequential_text(seed):
    """Generate a text in which each word is determined by the previous word."""
    return " ".join(f"n{(seed + 7 * step) % 30}" for step in range(40))


@pytest.fixture(scope="module")
def languages(spark):
    return fit_language_classifier(make_language_df(spark, range(600), words=60))


def test_held_out_languages_are_identified_without_rejection(spark, languages):
    df = identify_languages(
        make_language_df(spark, range(1000, 1300), words=40), languages
    )
    assert all(
        lang == pred and not rejected
        for lang, pred, rejected in results(df, "lang", "lang_pred", "rejected")
    )


def test_ambiguous_text_scores_are_calibrated_and_determine_rejection(spark, languages):
    df = identify_languages(
        make_language_df(spark, range(1000, 2500), words=2), languages
    )
    df = df.selectExpr("*", "lang = lang_pred AS is_right")
    correct, score, rejected = np.array(results(df, "is_right", "score", "rejected")).T
    assert score.mean() == pytest.approx(correct.mean(), abs=0.06)
    assert correct[rejected == 1].mean() < 0.65 < 0.85 < correct[rejected == 0].mean()


def test_language_id_uses_full_text_and_is_undetermined_without_letters(
    spark, languages
):
    texts = [
        f"{make_language_text('aa', 1, 5000)} {make_language_text('cc', 2, 100_000)}",
        "語",
        None,
        "",
        "12 + 3 → ½",
    ]
    actual = results(
        identify_languages(documents(spark, texts), languages), "lang_pred", "rejected"
    )
    assert actual[0] == ("cc", False) and actual[1][0] in SYLLABLES and actual[1][1]
    assert actual[2:] == [("und", True)] * 3


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0, True)), ("aa", ("aa", 1, False))]
)
def test_language_classifier_with_zero_or_one_class(spark, lang, expected):
    docs = make_df(spark, LABELLED_SCHEMA, [(1, "kalo", lang)])
    predictions_df = identify_languages(docs, fit_language_classifier(docs))
    assert results(predictions_df, "lang_pred", "score", "rejected") == [expected]


def test_balanced_sample_respects_limits_and_keeps_rare_labels(spark):
    rows = [("common", f"text {n % 900:03}") for n in range(3000)]
    rows += [("rare", f"text {n:03}") for n in range(5)] + [
        ("rare", "x" * 999),
        (None, "x"),
    ]
    examples_df = make_df(spark, "label string, text string", rows)
    sample = balanced_sample(examples_df, max_rows=50, max_bytes=320)
    assert len(sample) == 40 and sample["label"].to_pylist().count("rare") == 5
    assert sample == balanced_sample(
        examples_df.repartition(5), max_rows=50, max_bytes=320
    )


def test_toxicity_classifier_learns_from_positive_and_unlabelled_examples(spark):
    toxic_df = documents(
        spark, [make_comment(seed, True) for seed in range(1, 80)] + EDGE_CASE_TEXTS[:2]
    )
    unlabelled_df = documents(
        spark, [make_comment(seed, seed % 10 < 3) for seed in range(100, 900)]
    )
    model = fit_toxicity_classifier(toxic_df, unlabelled_df, prior=0.3)
    long_text = make_random_text("long", 100_000, 400)
    texts = [make_comment(seed, seed % 2) for seed in range(1000, 1200)] + [
        long_text,
        f"{long_text} snarfle",
    ]
    scored_df = score_toxicity(documents(spark, texts + EDGE_CASE_TEXTS), model)
    assert results(scored_df, "predicted") == [(0,), (1,)] * 101 + [(0,)] * len(
        EDGE_CASE_TEXTS
    )


def test_distinguishes_unseen_insult_variants_from_clean_words_with_same_prefix(spark):
    def make_variant_text(seed, is_toxic):
        return f"{make_random_text(seed, 30, 400)} {'grumpkin' if is_toxic else 'grumble'}{seed}"

    toxic_df = documents(spark, [make_variant_text(seed, True) for seed in range(60)])
    unlabelled_df = documents(
        spark, [make_variant_text(seed, seed % 5 == 0) for seed in range(100, 600)]
    )
    held_out_df = documents(
        spark, [make_variant_text(seed, seed % 2) for seed in range(1000, 1040)]
    )
    scored_df = score_toxicity(
        held_out_df, fit_toxicity_classifier(toxic_df, unlabelled_df, prior=0.2)
    )
    assert results(scored_df, "predicted") == [(0,), (1,)] * 20


def test_texts_without_words_produce_empty_vocabulary(spark):
    docs = documents(spark, ["?!", " "])
    assert not len(fit_toxicity_classifier(docs, docs, prior=0.5).terms)


def test_toxicity_score_equals_prior_without_positive_examples(spark):
    docs = documents(spark, ["some text", None])
    scored_df = score_toxicity(
        docs, fit_toxicity_classifier(documents(spark, []), docs, prior=0.1)
    )
    assert results(scored_df, "score", "predicted") == [(pytest.approx(0.1), 0)] * 2


def test_noise_contrastive_training_gives_normalised_next_symbol_probabilities():
    rng = np.random.default_rng(0)
    network = LogBilinear(np.full(10, 0.1))
    first, second = rng.integers(0, 10, (2, 40_000))
    network.train(np.column_stack([first, second, (first + 1) % 10]), 128, rng)
    ngrams = np.array(
        [(first, 3, symbol) for first in range(-1, 10) for symbol in range(10)]
    )
    probs = np.exp(
        network.log_probabilities(ngrams, network.log_normalisers())
    ).reshape(11, 10)
    np.testing.assert_allclose(probs.sum(axis=1), 1, atol=1e-5)
    assert all(probs[first + 1, (first + 1) % 10] > 0.9 for first in range(10))


def test_language_model_counts_exactly_across_shards_and_learns_word_order(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "SHARD_BYTES", 300_000)
    train_texts = [make_sequential_text(seed) for seed in range(1500)] + [
        make_random_text(0, 500),
        *EDGE_CASE_TEXTS,
    ]
    model = fit_language_model(documents(spark, train_texts), tokens=31, endings=4)
    reversed_text = " ".join(make_sequential_text(3).split()[::-1])
    texts = [
        make_sequential_text(3).upper(),
        reversed_text,
        make_random_text(0, 150_000),
        *train_texts[-30:],
    ]
    scored_df = score_texts(documents(spark, texts), model).selectExpr(
        "*", f"{model.total} AS total"
    )
    actual = np.array(
        results(scored_df, "n_tokens", "n_known", "total", "base_score", "score")
    )
    np.testing.assert_allclose(
        actual[:, :4], unigram_scores(texts, train_texts), rtol=1e-12
    )
    assert actual[1, 4] < actual[1, 3] < 4 * actual[0, 4] and (actual[:, 4] < 0).all()


def test_symbol_probability_is_split_among_tokens_by_smoothed_count(spark):
    model = fit_language_model(
        documents(spark, ["a a a xab yab yab zcd"]), tokens=1, endings=1
    )
    assert (model.symbols.tokens, model.symbols.endings) == ([b"a"], [b"ab"])
    assert model.symbols.masses == pytest.approx(
        [3.1, 1.1 + 2.1 + 0.1, 1.1 + 1.1 + 0.1]
    )
    scored_df = score_texts(documents(spark, ["xab", "yab", "unseenab"]), model)
    probs = 10 ** np.ravel(results(scored_df, "score"))
    assert probs / probs.sum() == pytest.approx(np.array([1.1, 2.1, 0.1]) / 3.3)


def test_language_model_fitted_on_empty_corpus_scores_zero(spark):
    scored_df = score_texts(
        documents(spark, ["a b", None]), fit_language_model(documents(spark, []))
    )
    actual = results(scored_df, "n_tokens", "n_known", "base_score", "score")
    np.testing.assert_allclose(actual, [(3, 0, 0, 0), (1, 0, 0, 0)], atol=1e-6)
