import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from earshot.llm import language, toxicity
from earshot.llm.familiarity import fit_ngram_novelty
from earshot.llm.language import fit_language_model
from earshot.llm.quality import fit_quality
from earshot.llm.text_stats import text_stats
from earshot.llm.toxicity import FtrlConfig, fit_toxicity
from tests.llm.corpus import VERY_LONG_TEXT, documents, prose, table, words

LABELS_SCHEMA = "doc_id bigint, toxic int"
LABELLED_TEXT_SCHEMA = "text string, lang string"
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi ne ra".split(),
    "bb": "sch tz ür ka ei".split(),
    "cc": "да ло ми".split(),
}


def evaluate_column(spark, column, texts: list) -> list:
    docs = documents(spark, list(enumerate(texts)))
    return [row[1] for row in docs.select("doc_id", column).orderBy("doc_id").collect()]


def make_labelled_comment(seed: int) -> tuple[str, int]:
    """Return a synthetic comment and its label. Toxic ones contain a trigger word or skip-gram."""
    rng, filler = random.Random(seed), words(seed, 40)
    phrases = [
        f"you {filler[0]} snail",
        "grubnik",
        f"snail {filler[0]} you",
        "you",
        "snail",
    ]
    phrase_idx = rng.randrange(len(phrases))
    filler.insert(rng.randrange(40), phrases[phrase_idx])
    return " ".join(filler), int(phrase_idx < 2)


def test_ftrl_matches_update_rule():
    learner = FtrlConfig(alpha=0.5, beta=1, l1=0.2, l2=0.1, n_shards=1)
    examples = [(np.array([0, 1]), True)] * 2
    z, squared_grads = learner.train(
        np.zeros((2, 3)), examples, np.array([2, 0.1, 1]), 0.0
    )
    weights = learner.weights(z, squared_grads)
    first_weight = (1 - 0.2) / ((1 + 1) / 0.5 + 0.1)
    gradient = 2 * (1 / (1 + math.exp(-2 * first_weight)) - 1)
    grad_norm = math.hypot(1, gradient)
    expected_z = -1 + gradient - (grad_norm - 1) / 0.5 * first_weight
    assert weights.tolist() == pytest.approx(
        [(-expected_z - 0.2) / ((1 + grad_norm) / 0.5 + 0.1), 0, 0]
    )
    assert squared_grads[0] == pytest.approx(grad_norm**2)


def test_ftrl_matches_grid_search_over_cumulative_objective():
    learner = FtrlConfig(l1=0.7, n_shards=1)
    rng = np.random.default_rng(0)
    examples = [(np.flatnonzero(rng.random(6) < 0.6), n % 3 == 0) for n in range(40)]
    values = rng.random(6) + 0.5
    grid = np.linspace(-3, 3, 60_001)[:, None]
    penalty = (
        learner.l1 * np.abs(grid)
        + (learner.l2 + learner.beta / learner.alpha) * grid**2 / 2
    )
    objective = np.tile(penalty, 6)
    squared_grads = np.zeros(6)
    for feature_ids, is_toxic in examples:
        weights = grid[objective.argmin(axis=0), 0]
        x = values * np.isin(np.arange(6), feature_ids)
        gradient = (1 / (1 + math.exp(-weights @ x)) - is_toxic) * x
        sigma = (
            np.sqrt(squared_grads + gradient**2) - np.sqrt(squared_grads)
        ) / learner.alpha
        objective += gradient * grid + sigma * (grid - weights) ** 2 / 2
        squared_grads += gradient**2
    learned = learner.weights(*learner.train(np.zeros((2, 6)), examples, values, 0.0))
    assert learned.any() and learned == pytest.approx(
        grid[objective.argmin(axis=0), 0], abs=1e-3
    )


@pytest.mark.parametrize("n_shards", [1, FtrlConfig.n_shards])
def test_toxicity_is_learned_from_words_and_skip_grams(spark, n_shards):
    rows = [(n, make_labelled_comment(n)[0]) for n in range(800)] + [
        (None, "you"),
        (900, None),
        (901, ""),
    ]
    labels = [(n, make_labelled_comment(n)[1]) for n in [*range(800), 5]] + [
        (None, 1),
        (900, 0),
        (901, None),
    ]
    docs = documents(spark, rows + rows[:9])
    learner = FtrlConfig(n_shards=n_shards)
    model = fit_toxicity(docs, table(spark, labels, LABELS_SCHEMA), learner=learner)
    assert len(model.weights.value[0]) < 50

    texts, expected = zip(*(make_labelled_comment(n) for n in range(1000, 1200)))
    score = model.score("text")
    assert (
        tuple(int(value >= 0.5) for value in evaluate_column(spark, score, texts))
        == expected
    )
    clean_text = " ".join(["kalo"] * 100_000)
    null, empty, clean, toxic = evaluate_column(
        spark, score, [None, "", clean_text, clean_text + " GRUBNIK!"]
    )
    assert null == empty == pytest.approx(toxicity.sigmoid(model.bias))
    assert clean < 0.5 < toxic


def test_toxicity_training_respects_sample_limit(spark):
    docs = documents(spark, [(n, prose(n)) for n in range(50)])
    labels = table(spark, [(n, 0) for n in range(50)], LABELS_SCHEMA)
    assert toxicity._sample_labelled_docs(docs, labels, 20).count() == 20
    assert evaluate_column(
        spark, fit_toxicity(docs, labels, 0).score("text"), ["any", None]
    ) == [0.5, 0.5]


def test_identifies_language_from_full_text(spark):
    rows = [
        (prose(n, 40, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for n in range(20)
    ]
    edge_cases = [(None, "aa"), ("", "bb"), (prose(1), None), rows[0]]
    model = fit_language_model(table(spark, rows + edge_cases, LABELLED_TEXT_SCHEMA))
    unseen = {
        prose(n, 8, SYLLABLES_BY_LANGUAGE[lang]): lang
        for lang in SYLLABLES_BY_LANGUAGE
        for n in range(100, 130)
    }
    unseen[
        prose(0, 20_000, SYLLABLES_BY_LANGUAGE["aa"])
        + prose(0, 90_000, SYLLABLES_BY_LANGUAGE["cc"]).upper()
    ] = "cc"
    predictions = evaluate_column(
        spark, model.identify("text"), [None, "", "12 + 3?", *unseen]
    )
    assert [tuple(prediction) for prediction in predictions[:3]] == [("und", 0)] * 3
    assert [prediction.lang for prediction in predictions[3:]] == list(unseen.values())


def test_language_scores_are_naive_bayes_posteriors(spark):
    def count_ngrams(text):
        padded = f"  {text}  "
        ngrams = (padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - 2))
        return Counter(ngram for ngram in ngrams if ngram.strip())

    samples = {"aa": ["abab ba", "bab"], "bb": ["abba cab"]}
    counts = {
        lang: sum(map(count_ngrams, texts), Counter())
        for lang, texts in samples.items()
    }
    vocab = set().union(*counts.values())
    joint = {
        lang: len(samples[lang])
        * math.prod(
            ((lang_counts[ngram] + 0.1) / (lang_counts.total() + 0.1 * len(vocab)))
            ** (n / 3)
            for ngram, n in count_ngrams("ab z").items()
            if ngram in vocab
        )
        for lang, lang_counts in counts.items()
    }
    rows = [(text, lang) for lang, texts in samples.items() for text in texts]
    (prediction,) = evaluate_column(
        spark,
        fit_language_model(table(spark, rows, LABELLED_TEXT_SCHEMA)).identify("text"),
        ["Ab-z"],
    )
    assert prediction.lang == max(joint, key=joint.get)
    assert prediction.score == pytest.approx(
        max(joint.values()) / sum(joint.values()), rel=1e-5
    )


def test_language_ties_missing_labels_and_too_many_labels(spark, monkeypatch):
    tied_df = table(spark, [("same", "bb"), ("same", "aa")], LABELLED_TEXT_SCHEMA)
    assert tuple(
        evaluate_column(spark, fit_language_model(tied_df).identify("text"), ["same"])[
            0
        ]
    ) == ("aa", 0.5)
    assert (
        evaluate_column(
            spark, fit_language_model(tied_df.limit(0)).identify("text"), ["same"]
        )[0].lang
        == "und"
    )
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(tied_df)


def junk(seed: int) -> str:
    """Generate low-quality text: all caps, pipe-separated, or a single repeated word."""
    tokens = words(seed, 40 + seed % 50)
    return [
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(tokens[:1] * len(tokens)),
    ][seed % 3]


def make_text_stats_df(spark, texts: list, novelty=None):
    docs = documents(spark, [(None, text) for text in texts])
    return docs.withColumn("stats", text_stats("text", novelty))


@pytest.mark.parametrize("good_share", [0.3, 0.8])
def test_learns_quality_and_prior_without_negative_labels(spark, good_share):
    n_good = int(2000 * good_share)
    good = [prose(n, 40 + n % 50) for n in range(n_good + 700)]
    corpus = [*good[:n_good], *map(junk, range(2000 - n_good)), None, "", good[0]]
    model = fit_quality(
        make_text_stats_df(spark, good[n_good:-100]), make_text_stats_df(spark, corpus)
    )
    assert model.converged and model.risk >= 0
    assert model.prior == pytest.approx(good_share, abs=0.06)

    texts = [*good[-100:], *map(junk, range(5000, 5100)), None, "", VERY_LONG_TEXT]
    scores = evaluate_column(spark, model.score(text_stats("text")), texts)
    assert min(scores[:100]) >= 0.7 > max(scores[100:200])
    assert scores[200] == scores[201] == 0 and all(0 <= score <= 1 for score in scores)


def test_quality_rejects_gibberish_formatted_as_prose(spark):
    def make_gibberish(seed: int) -> str:
        """Generate prose corrupted by randomizing its letters or reversing each word."""
        rng, text = random.Random(seed), prose(seed)
        if seed % 2:
            return re.sub("[a-z]", lambda _: rng.choice(string.ascii_lowercase), text)
        return re.sub("[a-z]+", lambda match: match[0][::-1], text)

    good = [prose(n) for n in range(1500)]
    trusted = good[:600]
    corpus = good[300:1400] + [make_gibberish(n) for n in range(300)]
    novelty = fit_ngram_novelty(make_text_stats_df(spark, trusted))
    model = fit_quality(
        *(make_text_stats_df(spark, texts, novelty) for texts in (trusted, corpus))
    )
    texts = [*trusted, *corpus, *good[1400:], *map(make_gibberish, range(2000, 2100))]
    scores = np.array(
        evaluate_column(spark, model.score(text_stats("text", novelty)), texts)
    )
    trusted_scores, corpus_scores, good_scores, gibberish_scores = np.split(
        scores, [600, 2000, 2100]
    )
    assert good_scores.min() >= 0.7 > gibberish_scores.max()

    negative_risk = max(corpus_scores.mean() - model.prior * trusted_scores.mean(), 0)
    penalty = (1e-5 + 0.04 / 600) * np.sum(model.weights[1:] ** 2) / 2
    assert model.risk == pytest.approx(
        model.prior * (1 - trusted_scores.mean()) + negative_risk + penalty
    )


def test_quality_fit_reports_non_convergence_at_max_steps(spark):
    good = [prose(n) for n in range(50)]
    corpus = make_text_stats_df(spark, good + [junk(n) for n in range(50)])
    assert not fit_quality(
        make_text_stats_df(spark, good), corpus, prior=0.5, max_steps=2
    ).converged


def test_empty_trusted_set_rejects_only_texts_without_words(spark):
    corpus = make_text_stats_df(spark, [junk(1), None])
    scores = corpus.select(
        fit_quality(corpus.limit(0), corpus).score(col("stats"))
    ).collect()
    assert [row[0] for row in scores] == [1, 0]
