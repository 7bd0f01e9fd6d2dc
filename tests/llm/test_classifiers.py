"""The text classifiers against plain Python and on tables, all made up for the tests."""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from snapkeep.llm import quality, toxicity

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "tu", "sa") for b in ("ra", "ne", "sto", "vik", "lum", "do")]


def brute_force_scores(docs, labels):
    """Scores by doc_id of (doc_id, text, host, path, half) rows, each step written out for one document at a time."""
    level = lambda value, edges: sum(value >= edge for edge in edges)
    logistic = lambda x: 1 / (1 + math.exp(-x))
    known = [d for d in docs if d[0] in labels]

    def word_score(text, half):
        other = [(labels[d[0]], set(d[1].lower().split())) for d in known if d[4] != half]
        total = collections.Counter(q for q, _ in other)
        prior = quality.WORD_PRIOR / len(other)
        share = lambda word, q: sum(word in words for label, words in other if label == q) / total[q] + prior
        weights = [math.log(share(word, 1) / share(word, 0)) for word in set(text.lower().split())]
        return sum(weights) / max(len(weights), 1)

    def levels(text, half):
        words = re.split(r"\s+", text)
        repeated = 1 - len(set(words)) / len(words)
        return {
            "symbols": (level(len(re.findall(r"[^A-Za-z0-9\s.,]", text)) / max(len(text), 1), quality.SYMBOL_EDGES), 9),
            "capitals": (level(len(re.findall(r"[A-Z]", text)) / max(len(text), 1), quality.CAPITAL_EDGES), 9),
            "repeats": ((level(len(words), quality.LENGTH_EDGES), level(repeated, quality.REPEAT_EDGES)), 81),
            "words": (level(word_score(text, half), quality.WORD_EDGES), 11),
        }

    found = {d[0]: levels(d[1], d[4]) for d in docs}
    total = collections.Counter(labels[d[0]] for d in known)

    def evidence(i):
        share = lambda name, q: (sum(labels[d[0]] == q and found[d[0]][name] == found[i][name] for d in known) + 0.5) / (total[q] + 0.5 * found[i][name][1])
        return sum(math.log(share(name, 1) / share(name, 0)) for name in found[i])

    overall = total[1] / len(known)
    logit = lambda p: math.log(p / (1 - p))
    good = {d[0]: labels.get(d[0], logistic(evidence(d[0]) + logit(overall))) for d in docs}

    def site(key):
        groups = collections.defaultdict(list)
        for d in docs:
            groups[key(d)].append(good[d[0]])
        spread = sum(len(g) * (sum(g) / len(g) - overall) ** 2 for g in groups.values()) / len(docs)
        between = spread - overall * (1 - overall) * len(groups) / len(docs)
        strength = min(max(overall * (1 - overall) / between - 1, 1), 10_000) if between > 0 else 10_000
        return lambda d, prior: (sum(groups[key(d)]) - good[d[0]] + strength * prior) / (len(groups[key(d)]) - 1 + strength)

    host, path = site(lambda d: d[2]), site(lambda d: d[2:4])
    return {d[0]: logistic(evidence(d[0]) + logit(path(d, host(d, overall)))) for d in docs}


def test_quality_equals_brute_force(spark):
    rng = random.Random(9)
    docs, labels = [], {}
    for i in range(90):
        good = rng.random() < (0.9 if i % 3 else 0.4)
        text = " ".join(rng.choice(WORDS[:24] if good else WORDS[12:]) for _ in range(rng.randint(1, 30)))
        docs.append((i, text.upper() if i % 11 == 0 else text + "!" * (i % 4), f"h{i % 3}", f"p{i % 2}"))
        if i < 70:
            labels[i] = int(good)
    made = spark.createDataFrame([*docs, (90, "", "h1", "p9")], "doc_id long, text string, source string, lang string").repartition(3)
    halves = made.select("*", F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half"))
    expected = brute_force_scores([tuple(r) for r in halves.collect()], labels)
    found = quality.quality_scores(made, spark.createDataFrame(list(labels.items()), "doc_id long, quality int"))
    assert {r["doc_id"]: r["score"] for r in found.collect()} == pytest.approx(expected, abs=1e-6)


def test_quality_learns_from_words(spark, tmp_path):
    """Good and bad texts of the same shape, told apart by their words alone, also where no label was seen."""
    rng = random.Random(10)
    texts = [" ".join(rng.choice(WORDS[:24] if i % 2 else WORDS[12:]) for _ in range(40)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "s", "en") for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    found = quality.document_quality(spark, str(tmp_path)).where("held_out").collect()
    assert len(found) > 80
    assert sum(r["kept"] == (r["doc_id"] % 2 == 1) for r in found) >= 0.95 * len(found)


def test_toxicity_spares_neutral_mentions(spark, tmp_path):
    """Labels in which a group is named mostly by toxic texts: unseen neutral texts that name it stay neutral."""
    rng = random.Random(11)
    rows = []
    for i in range(1500):
        toxic = int(rng.random() < 0.3)
        group = rng.choice(["muslims", "muslims", "christians"] if toxic else ["christians", "jews", "hindus", "muslims", "", "", ""])
        words = [rng.choice(WORDS) for _ in range(20)] + [group] + ([rng.choice(["vile", "rotten", "filth"])] if toxic else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), toxic))
    made = spark.createDataFrame([*rows, (1500, None, None), (1501, "", None)], "doc_id long, text string, toxic int")
    made.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    made.select("doc_id", "toxic").write.parquet(str(tmp_path / "labels.parquet"))
    found = {r["doc_id"]: r for r in toxicity.document_toxicity(spark, str(tmp_path)).collect()}
    assert len(found) == 1502 and found[1500]["predicted"] == found[1501]["predicted"] == 0
    assert all(found[i]["predicted"] == toxic for i, _, toxic in rows if found[i]["held_out"])
    empty = made.limit(0)
    assert toxicity.toxicity_scores(empty, toxicity.train(empty)).count() == 0
