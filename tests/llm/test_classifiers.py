"""Held-out accuracy of the toxicity and quality classifiers, and their results for odd rows."""

import random

import numpy as np
import pytest

from smogwatch.llm.common import labelled_sample
from smogwatch.llm.quality import NeighbourModel, fit_quality, score_quality, trigram_profile
from smogwatch.llm.toxicity import fit_toxicity, grams, score_toxicity
from tests.llm.odd import ODD, documents

#: Made up for the test: nonsense words that stand for insults, and misspelt forms that training never shows.
INSULTS = ["grobnakker", "flimwurzel", "snorkbaddle"]
MISSPELT = ["grobnakkerr", "fliimwurzel", "snorkbadddle"]
PLAIN = "the river station reports mild weather over fields while people walk home along quiet green roads".split()


def texts(label, n, seed, marks):
    rng = random.Random(seed)
    for _ in range(n):
        words = rng.choices(PLAIN, k=30)
        if label:
            words[rng.randrange(30)] = rng.choice(marks)
        yield " ".join(words)


def labelled(spark, column, rows):
    docs = documents(spark, list(enumerate(t for t, _ in rows)))
    return docs, spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)], f"doc_id long, {column} int")


def test_toxicity_finds_misspelt_insults(spark):
    train = [(t, y) for y in (0, 1) for t in texts(y, 200, y, INSULTS)]
    model = fit_toxicity(*labelled(spark, "toxic", train))
    unseen = [(t, y) for y in (0, 1) for t in texts(y, 50, 10 + y, MISSPELT)]
    scored = score_toxicity(documents(spark, [(i, t) for i, (t, _) in enumerate(unseen)]), model).collect()
    assert sum(r.predicted == unseen[r.doc_id][1] for r in scored) >= 95


def test_quality_votes_of_similar_texts(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choices(PLAIN, k=40)) for _ in range(150)]
    bad = ["".join(rng.choices("xqz#$0189 ", k=200)) for _ in range(150)]
    rows = [(t, 1) for t in good] + [(t, 0) for t in bad]
    model = fit_quality(*labelled(spark, "quality", rows[:100] + rows[150:250]))
    unseen = rows[100:150] + rows[250:]
    scored = score_quality(documents(spark, [(i, t) for i, (t, _) in enumerate(unseen)]), model).collect()
    assert sum(r.predicted == unseen[r.doc_id][1] for r in scored) >= 95


@pytest.mark.parametrize(("fit", "score", "label"), [(fit_toxicity, score_toxicity, "toxic"), (fit_quality, score_quality, "quality")])
def test_odd_rows_all_get_a_score(spark, fit, score, label):
    docs = documents(spark, ODD)
    none = spark.createDataFrame([(3, 1), (4, 0), (None, 1), (5, None)], f"doc_id long, {label} int")
    for labels in (none, none.limit(0)):
        scored = score(docs, fit(docs, labels)).collect()
        assert len(scored) == len(ODD)
        assert all(0 <= r.score <= 1 and r.predicted in (0, 1) and r.items == "own" for r in scored)
    assert score(docs.limit(0), fit(docs.limit(0), none)).count() == 0


@pytest.mark.parametrize(("word", "other", "shared"), [("cattle", "battle", 6), ("слово", "клово", 3), ("漢字学校", "文字学校", 3)])
def test_words_share_the_parts_that_their_characters_share(word, other, shared):
    marked = f"<{word}>"
    assert len(grams(word.encode())) == 1 + sum(len(marked) - n + 1 for n in (3, 4, 5))
    both = {m[i : i + n] for m in (marked,) for n in (3, 4, 5) for i in range(len(m) - n + 1)} & {
        m[i : i + n] for m in (f"<{other}>",) for n in (3, 4, 5) for i in range(len(m) - n + 1)}
    assert len(set(grams(word.encode())) & set(grams(other.encode()))) == len(both) >= shared


def test_training_texts_stay_under_their_bytes(spark):
    docs, labels = labelled(spark, "toxic", [("x" * (100 + i), i % 2) for i in range(200)])
    whole = labelled_sample(docs, labels, "toxic", {0: 100, 1: 100}, 250)
    some = labelled_sample(docs, labels, "toxic", {0: 100, 1: 100}, 250, total_bytes=2000)
    assert set(some) < set(whole)
    for y in (0, 1):
        assert 2000 - 300 < sum(len(t) for t, label in some if label == y) <= 2000


def test_votes_weigh_the_nearest_texts_by_cosine():
    rng = random.Random(5)
    texts = [" ".join(rng.choices(PLAIN, k=12)).encode() for _ in range(60)]
    model = NeighbourModel.fit([(t, i % 3 == 0) for i, t in enumerate(texts[:40])], dim=8, neighbours=7)
    for text, score in zip(texts, model.score(texts), strict=True):
        own = trigram_profile(text) @ model.projection
        cosines = [float(own @ v / np.linalg.norm(own)) for v in model.vectors]
        nearest = sorted(range(40), key=lambda i: -cosines[i])[:7]
        weights = [max(cosines[i], 0) for i in nearest]
        votes = sum(w for w, i in zip(weights, nearest, strict=True) if i % 3 == 0)
        assert score == pytest.approx(votes / sum(weights), abs=1e-4)
