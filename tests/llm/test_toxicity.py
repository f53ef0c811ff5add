"""The toxicity model by held-out accuracy, on texts made up for the test."""

import random

import numpy as np
import pytest

from wattlake.llm import toxicity


def made_up(n, seed):
    """Invented words; every third text holds a few that begin with 'grumf'."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(["la", "mi", "ros", "te", "un"], k=rng.randint(1, 4)))
                 for _ in range(rng.randint(5, 200))]
        if i % 3 == 0:
            for _ in range(max(1, len(words) // 20)):
                words.insert(rng.randrange(len(words)), "grumf" + rng.choice(["o", "ix", "ette", "ul", "ard"]))
        rows.append((" ".join(words), int(i % 3 == 0)))
    return rows


@pytest.fixture(scope="module")
def model():
    texts, labels = zip(*made_up(600, 1))
    return toxicity.fit_toxicity(texts, labels)


def test_held_out_accuracy(model):
    texts, labels = zip(*made_up(300, 2))
    wrong = (model.scores(texts) >= 0.5) != np.array(labels, bool)
    assert wrong.mean() < 0.03


def test_all_of_a_long_text_is_read(model):
    clean = "la miros te unla " * 5000
    low, high, empty, none = model.scores([clean, clean + "grumfix " * 3 + clean, "", None])
    assert low < 0.5 <= high and empty == none and empty < 0.5


def test_all_of_unspaced_and_joined_texts_is_read():
    """Invented strings of Chinese and Thai characters and joined words; '龘靐' and the like stand for toxic words."""
    rng = random.Random(6)
    for letters, bad, end in (("山水火木金土日月天地人口", "龘靐", "。"), ("กขคงจฉชซ", "ฬฮฬฮ", "ฯ"), ("lamiroste", "grumf", "un")):
        def text(toxic):
            runs = ["".join(rng.choices(letters, k=rng.randint(40, 80))) for _ in range(4)]
            if toxic:
                runs[2] = runs[2][:30] + bad + runs[2][30:]
            return end.join(runs)
        label = np.arange(400) % 2
        texts = [text(y) for y in label]
        model = toxicity.fit_toxicity(texts[:300], label[:300])
        assert ((model.scores(texts[300:]) >= 0.5) == label[300:]).mean() > 0.95, bad


def test_gradients_match_differences():
    rng = np.random.default_rng(3)
    net = toxicity.Network(1)
    net.weights = {k: v.astype(float) for k, v in net.weights.items()}
    x = rng.normal(size=(toxicity.WINDOW, 5, 4))
    x[20:, 0] = 0
    y, w = np.array([0, 1, 1, 0, 1.0]), np.ones(5)
    loss = lambda: np.mean(np.logaddexp(0, net.forward(x)) - y * net.forward(x))
    for name, gradient in net.gradients(x, y, w).items():
        at = tuple(0 for _ in gradient.shape)
        held = net.weights[name][at]
        net.weights[name][at] = held + 1e-2
        up = loss()
        net.weights[name][at] = held - 1e-2
        down = loss()
        net.weights[name][at] = held
        assert abs((up - down) / 2e-2 - gradient[at]) < 1e-3, name


def test_tables_and_missing_labels(spark):
    rows = [(i, *row) for i, row in enumerate(made_up(300, 4))]
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in rows] + [(None, None, None), (1, rows[1][1], "s")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (7, None)], "doc_id long, toxic int")
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert abs(len(ids) - 202) <= 6 and None in ids
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == docs.count()
    assert toxicity.without_toxic(docs.limit(0), labels).count() == 0
