from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.corpus import read_corpus_table
from shelfcast.llm.labelled import (
    LabelledSample,
    SampleBounds,
    draw_stratified_sample,
    score_text,
)
from shelfcast.llm.quality import fit_quality_classifier, train_quality
from shelfcast.llm.toxicity import (
    NetworkSettings,
    fit_toxicity_classifier,
    train_toxicity,
)
from shelfcast.llm.word_windows import WordWindows
from shelfcast.sources.small_tables import create_small_table
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text

# Synthetic placeholders for insults.
INSULTS = ["grobnak", "snivelpox", "dreckwit"]


def make_labels_table(spark, rows):
    return create_small_table(
        spark, [(n, y, y) for n, y in rows], "doc_id long, quality int, toxic int"
    )


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    words[rng.randrange(80)] = rng.choice(INSULTS)
    return " ".join(words)


def make_labelled_sample(positives, negatives):
    texts = [text for pair in zip(positives, negatives, strict=True) for text in pair]
    return LabelledSample(pa.array(texts), np.tile([1, 0], len(positives)), share=0.5)


@pytest.fixture(scope="module")
def insults():
    return make_labelled_sample(
        [generate_toxic_text(n) for n in range(90)],
        [generate_text(n, 80) for n in range(100, 190)],
    )


def test_windows_overlap_and_cover_every_word():
    windows = WordWindows.of(pa.array(["A b,c “d” É f", "", "g"]), length=4, stride=3)
    window_words = np.array([*windows.words.to_pylist(), "_"])[windows.steps.T]
    assert ["".join(window) for window in window_words] == [
        "abcd",
        "déf_",
        "____",
        "g___",
    ]
    assert windows.counts.tolist() == [2, 1, 1]


def test_gradients_match_finite_differences(insults):
    settings = NetworkSettings(
        window=5, stride=3, hidden=3, embedding=2, common=4, steps=2
    )
    network = fit_toxicity_classifier(insults, settings)
    rng = np.random.default_rng(0)
    network.weights = {
        name: rng.normal(0, 0.4, w.shape) for name, w in network.weights.items()
    }
    texts = pa.array([generate_toxic_text(500), generate_text(1, 9), ""])
    labels = np.array([1, 0, 0])
    gradients = network.gradients(WordWindows.of(texts, 5, 3), labels, np.ones(3))

    for name, weight in network.weights.items():
        direction = rng.standard_normal(weight.shape)
        losses = []
        for step in (1e-6, -1e-6):
            network.weights[name] = weight + step * direction
            losses.append(-np.log(np.abs(1 - labels - network.score(texts))).sum())
        network.weights[name] = weight
        slope = (losses[0] - losses[1]) / 2e-6
        assert (gradients[name] * direction).sum() == pytest.approx(
            slope, rel=1e-4
        ), name


def test_detects_insult_anywhere_in_long_text(insults):
    network = fit_toxicity_classifier(insults, NetworkSettings(steps=60))
    clean = generate_text(999, 3000)
    texts = [
        f"Grobnak! {clean}",
        f"{clean} DRECKWIT",
        f"{clean} “snivelpoxes” {clean}",
        clean,
        "",
    ]
    assert (network.score(pa.array(texts)) >= 0.3).tolist() == [
        True,
        True,
        True,
        False,
        False,
    ]
    unbatched_score = network.score(pa.array(texts[3:4]))
    assert unbatched_score == pytest.approx(network.score(pa.array(texts))[3], rel=1e-4)


def test_network_learns_word_order():
    def make_texts(phrase, seeds):
        return [
            f"{generate_text(n, n % 5)} {phrase} {generate_text(-n, 3)}" for n in seeds
        ]

    sample = make_labelled_sample(
        make_texts("you are", range(200)), make_texts("are you", range(200))
    )
    network = fit_toxicity_classifier(
        sample, NetworkSettings(window=12, stride=8, batch_bytes=2048)
    )
    assert network.score(pa.array(make_texts("you are", range(300, 320)))).min() > 0.5
    assert network.score(pa.array(make_texts("are you", range(300, 320)))).max() < 0.5


def test_quality_score_reflects_entire_text():
    def generate_junk(seed, n_words):
        return generate_text(seed, n_words).upper().replace(" ", "!! $$ ")

    sample = make_labelled_sample(
        [generate_text(n, 200) for n in range(60)],
        [generate_junk(n, 200) for n in range(60, 120)],
    )
    good = generate_text(500, 1000)
    bad = generate_junk(501, 5000)
    scores = fit_quality_classifier(sample, 16_384).score(
        pa.array([good, f"{good} {bad}", bad])
    )
    assert scores[0] > 0.9 and 0.3 > scores[1] > scores[2]


def test_stratified_sample_is_bounded_per_class_and_deterministic(spark):
    rows = [(n, "x" * (500 if n == 7 else 10 + 20 * (n % 10 == 0))) for n in range(200)]
    labels = [(n, int(n % 10 == 0)) for n in range(200)]
    labels = make_labels_table(
        spark, [*labels, (0, 0), (1, None), (2, 7), (None, 1), (999, 1)]
    )
    bounds = SampleBounds(rows_per_class=30, bytes_per_class=400, bytes_per_text=100)
    first, second = (
        draw_stratified_sample(
            make_documents(spark, rows, partitions), labels, "toxic", bounds, "text"
        )
        for partitions in (1, 4)
    )
    assert np.bincount(first.labels).tolist() in ([30, 13], [29, 13])
    assert first.share == pytest.approx(0.1)
    assert first.labels.tolist() == second.labels.tolist()


def quick_toxicity(docs, labels):
    return train_toxicity(docs, labels, settings=NetworkSettings(steps=5))


@pytest.mark.parametrize("train", [train_quality, quick_toxicity])
def test_handles_edge_case_rows_missing_classes_and_empty_tables(
    spark, odd_docs, no_docs, train
):
    def train_and_score(docs, labels):
        classifier = train(docs, make_labels_table(spark, labels))
        return [score for (score,) in docs.select(score_text(classifier)).collect()]

    for labels in ([(1, 0), (2, 1), (3, 0), (4, 1), (6, 1), (9, 0)], [(1, 0), (2, 1)]):
        scores = train_and_score(odd_docs, labels)
        assert len(scores) == len(EDGE_CASE_ROWS) and all(
            0 <= score <= 1 for score in scores
        )
    assert set(train_and_score(odd_docs, [(4, 1), (5, 1)])) == {1.0}
    assert set(train_and_score(odd_docs, [])) == {0.0}
    assert train_and_score(no_docs, [(1, 1)]) == []


@pytest.mark.parametrize(
    ("report", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_held_out_accuracy(spark, data_root, report, label, folds, fold):
    data_dir = str(data_root / "sf0.1")
    scored = report(spark, data_dir).toPandas()
    assert len(scored) == read_corpus_table(spark, data_dir).count()
    in_fold = [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scored.doc_id
    ]
    assert scored.held_out.tolist() == in_fold
    assert (scored.predicted == (scored.score >= 0.3)).all()
    held_out = scored[scored.held_out].merge(
        read_corpus_table(spark, data_dir, "labels").toPandas()
    )
    is_correct = held_out.predicted == held_out[label]
    assert (
        is_correct.mean() >= 0.96
        and is_correct.groupby(held_out[label]).mean().min() >= 0.85
    )
