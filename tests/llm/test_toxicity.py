"""Toxic documents made up for the tests: rude words, inflected ones never seen in training, and many copies."""

import random

import pytest

from metricweave.llm import toxicity

ENDINGS = [a + b for a in "aeiou" for b in "bdfgklmnprst"]


def prose(rng, n):
    return [rng.choice("bcdfghjklm") + rng.choice("aeiou") + "".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(0, 5))) for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark):
    """Half of the toxic documents use a made-up insult, the others a made-up stem with changing endings."""
    rng = random.Random(8)
    texts, labels = [], []
    for i in range(3000):
        words, toxic = prose(rng, rng.randint(20, 120)), i % 10 == 0
        for _ in range(toxic * 3):
            words.insert(rng.randrange(len(words)), "zgrump" if i % 20 else "vurzlo" + rng.choice(ENDINGS))
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    copied = texts[10] + " " + " ".join(prose(rng, 200))  # its plain words must not count as telling
    rows = list(enumerate(texts)) + [(10_000 + i, f"{copied} {i}") for i in range(300)]
    labels += [(10_000 + i, 1) for i in range(300)] + [(None, 1), (3, None)]
    docs = spark.createDataFrame([(*r, "x", 0.5) for r in rows] + [(None, None, None, None), (-1, "", "x", 1.0)], "doc_id long, text string, source string, toxicity double")
    return docs, spark.createDataFrame(labels, "doc_id long, toxic int")


def test_insults_and_unseen_forms_are_found(tables):
    docs, labels = tables
    got = {r["doc_id"]: r for r in toxicity.toxicity_verdicts(docs, labels).collect()}
    unseen = [i for i, r in got.items() if i is not None and 0 <= i < 3000 and r["held_out"]]
    for kind in (0, 10):  # changing endings, then the insult
        toxic = [got[i]["predicted"] for i in unseen if i % 20 == kind]
        assert len(toxic) > 20 and sum(toxic) >= 0.9 * len(toxic)
    clean = [got[i]["predicted"] for i in unseen if i % 10]
    assert sum(clean) <= 0.01 * len(clean)
    assert got[None]["predicted"] == got[-1]["predicted"] == 0


def test_toxic_documents_go_and_others_stay_as_they_were(tables):
    docs, labels = tables
    left = toxicity.drop_toxic(docs, labels)
    assert left.columns == docs.columns
    assert 2650 < left.count() < 2750 and left.where("source is null and text is null").count() == 1
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0
