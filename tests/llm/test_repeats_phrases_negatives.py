"""Repeated passages, collocations and hard negatives against direct counts over rows built here."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwell.llm import hard_negatives, phrases, repeats

ODD_TEXTS = [None, "", " ", "one", "Ünï cödé ☃", "a b. a b! A B, a  b\ta b\n a b", "no-end " * 70]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(("red", "blue", "green", "old", "new", "sea.", "sky", "the")) + rng.choice(("", "", "s")) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose(1, 60)
    texts = ODD_TEXTS + [prose(i, 50) for i in range(20)] + [prose(30 + i, 9 + i) + " " + shared + " " + prose(60 + i, 7) for i in range(6)]
    texts += [shared + " x " + shared, prose(2, 50), prose(2, 50)]
    rows = [(None if i == 3 else i, ("en", "fr", None)[i % 3], text, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, lang string, text string, parcel string")


@pytest.mark.parametrize("passage,chars", [(35, 8_000_000), (12, 900), (1, 3000)])
def test_repeated_passages_equal_counts_of_all_windows(docs, passage, chars):
    rows = docs.select("doc_id", "text").collect()
    words = {row.doc_id: (row.text or "").split() for row in rows}
    count = Counter(tuple(found[i : i + passage]) for found in words.values() for i in range(len(found) - passage + 1))
    result = repeats.without_repeated_passages(docs, passage, chars).collect()
    assert len(result) == len(rows)
    for row in result:
        found = words[row.doc_id]
        gone = {i + j for i in range(len(found) - passage + 1) if count[tuple(found[i : i + passage])] > 1 for j in range(passage)}
        assert row.n_words == len(found)
        assert {i for span in row.spans for i in range(span.start, span.end)} == gone
        assert row.kept == " ".join(word for i, word in enumerate(found) if i not in gone)


@pytest.mark.parametrize("share", [100, 60])
def test_collocations_equal_direct_counts(docs, share):
    count, total = defaultdict(Counter), Counter()
    for row in docs.collect():
        lang = row.lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (row.text or "").encode().lower().decode()):
            found = re.findall("[^ \t]+", piece)
            total[lang] += len(found)
            for size in range(1, 5):
                count[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    expected = []
    for lang, seen in count.items():
        frequent = {phrase: a for phrase, a in seen.items() if len(phrase) > 1 and a >= 4}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and 100 * a >= share * frequent[p[i:j]]}
        ranked = sorted(
            (-min(1000 * a * total[lang] // (seen[p[:k]] * seen[p[k:]]) for k in range(1, len(p))), -a, " ".join(p).encode())
            for p, a in frequent.items() if p not in inner
        )
        expected += [(lang, i + 1, p.decode(), -a, -score) for i, (score, a, p) in enumerate(ranked[:15])]
    rows = phrases.collocations(docs, most_words=4, min_count=4, per_lang=15, absorbed_percent=share, parcel_chars=2500).collect()
    assert sorted((r.lang, r["rank"], r.phrase, r.a, r.score) for r in rows) == sorted(expected) != []


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(i % 3), (centres[i % 6] + rng.normal(size=8) / 4).tolist()) for i in range(900)]
    rows += [(900 + i, i % 3, rows[20][2]) for i in range(40)]
    rows += [(1000, None, [1.0] * 8), (1001, 1, None), (1002, 1, [None] * 8), (1003, 1, [math.nan] * 8), (1004, 1, [math.inf] * 8)]
    rows += [rows[30], (None, 1, [1.0] * 8), (1005, 2, [1.0, 2.0]), (1010, 7, [3.0] * 8)]
    return spark.createDataFrame([(*row, "clash") for row in rows], "vec_id long, label int, embedding array<float>, block string")


@pytest.mark.parametrize("block", [8192, 300])
def test_hard_negatives_equal_a_full_search(vectors, block):
    usable = {}
    for row in vectors.collect():
        if None not in (row.vec_id, row.label, row.embedding) and all(x is not None and math.isfinite(x) for x in row.embedding):
            usable[row.vec_id] = (row.label, [math.floor(256 * x) for x in row.embedding])
    expected = []
    for anchor in filter(lambda i: i % 10 == 0, usable):
        label, own = usable[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(own, other)), i) for i, (_, other) in usable.items() if i != anchor)
        for best, positive in [(-s, i) for s, i in ranked if usable[i][0] == label][:5]:
            fits = [(i, -s) for s, i in ranked if usable[i][0] != label and 50 * best <= -100 * s <= 95 * best]
            expected += [(anchor, positive, place + 1, i, best, score) for place, (i, score) in enumerate(fits[:3])]
    rows = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0, block_vectors=block).collect()
    assert sorted(map(tuple, rows)) == sorted(expected) != []


def test_cover_tree_nodes_hold_their_points():
    points = np.random.default_rng(1).normal(size=(3000, 4))
    order, nodes = hard_negatives.cover_tree(points)
    assert sorted(order) == list(range(3000))
    for centre, radius, start, end, first, last in nodes:
        own = points[order[int(start) : int(end)]]
        assert np.isclose(np.linalg.norm(own - points[order[int(centre)]], axis=1).max(), radius)
        if last > first:
            children = nodes[int(first) : int(last)]
            assert centre in children[:, 0] and children[:, 1].max() <= radius
            assert [start, end] == [children[0, 2], children[-1, 3]]


def test_empty_tables_give_empty_results(docs, vectors):
    assert repeats.without_repeated_passages(docs.where("false")).collect() == []
    assert phrases.collocations(docs.where("false")).collect() == []
    assert hard_negatives.hard_negatives(vectors.where("false"), F.col("vec_id") % 10 == 0).collect() == []
