"""Spans that the random field adds: what it learns from, what it finds, and how it chooses."""

import random
import string

import pytest
from pyspark.sql import functions as F

from sparkwell.llm import personal_data as pd

WORDS = "river garden stone paper window market winter letter".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def field(spark):
    """Learnt from long made-up texts: keys after a name, long numbers, and numbers that are nobody's data."""
    rng = random.Random(3)
    kinds = (lambda: f'token = "{"".join(rng.choices("0123456789abcdef", k=40))}"', lambda: "".join(rng.choices("123456789", k=16)),
             lambda: f"version {rng.randint(1, 9)}.{rng.randint(0, 9)}.", lambda: f"in {rng.randint(1, 400)} parts")
    texts = [f"{prose(rng, 900)} {kinds[i % 4]()} {prose(rng, 5)}" for i in range(120)]
    return pd.fit_span_field(spark.createDataFrame([(text,) for text in texts], "text string"))


def test_named_keys_are_found_that_no_pattern_states(field):
    rng = random.Random(9)
    find, hits, found = field.finder(), 0, 0
    for _ in range(200):
        # Made-up keys, shorter than any taught one and of other letters.
        key = "-".join("".join(rng.choices(string.ascii_lowercase, k=3)) + str(rng.randint(10, 99)) for _ in range(rng.randint(1, 3)))
        lead = f"{prose(rng, 4)} {rng.randint(1, 99)} {prose(rng, 2)} on 2023-04-{rng.randint(10, 28)} token = \""
        text = f'{lead}{key}" {prose(rng, 3)} version {rng.randint(1, 9)}.'
        assert not pd.sure_spans(text)
        spans = find(text, [])
        hits += ("secret", len(lead), len(lead) + len(key)) in spans
        found += len(spans)
    assert hits >= 0.9 * 200 and hits >= 0.9 * found


def test_segmentation_equals_trying_all(field):
    rng = random.Random(5)

    def best_total(parts, first: int) -> float:
        if first == len(parts):
            return 0.0
        totals = [best_total(parts, first + 1)]
        for last in range(first, len(parts)):
            look = list(pd.looks(parts[first : last + 1]))[-1][1]
            totals.append(max(field.best_scores(look)) + best_total(parts, last + 1))
        return max(totals)

    for _ in range(150):
        text = "".join(rng.choices(["12", "4242424242", "-", ".", "a1", " 7", "@", "x"], k=rng.randint(1, 7))).strip()
        for stretch in pd.STRETCH.finditer(text):
            parts = list(pd.atoms(text, *stretch.span()))
            total = 0.0
            for kind, start, end in pd.best_spans(text, *stretch.span(), ([], []), field.best_scores):
                inside = [part for part in parts if start <= part[0] and part[1] <= end]
                look = list(pd.looks(inside))[-1][1]
                total += field.best_scores(look)[pd.KINDS.index(kind)]
            assert total == pytest.approx(best_total(parts, 0))


def test_pattern_spans_are_left_alone_on_a_long_line(field):
    rng = random.Random(6)
    # Made-up addresses and numbers on one line.
    text = " ".join(rng.choice(("10.0.0.1", "4000000000000001", "17")) for _ in range(20000))
    base = pd.base_spans(text)
    added = field.finder()(text, base)
    starts, ends = pd.joined_ranges(base)
    covered = set().union(*(range(a, b) for a, b in zip(starts, ends)))
    assert added and not any(start in covered or end - 1 in covered for _, start, end in added)


def test_odd_rows(spark, field):
    rows = spark.createDataFrame([(None, 1), ("", 2), ("7" * 5000, 3), ("no digits", 4)], "text string, found int")
    spans = [row[0] for row in rows.select(F.size(pd.personal_spans(field)("text"))).collect()]
    assert spans[0] == spans[1] == spans[3] == 0
    assert pd.fit_span_field(rows.limit(0)).weights == {}
