"""Personal data in text: sure patterns, and more spans by a semi-Markov random field.

The patterns find what has the exact form of an e-mail or IP address, a card or
a phone number.  The field scores whole candidate spans by their shape, length
and surroundings and chooses borders and kinds together by dynamic programming
over spans of bounded length.  It learns from sure spans of a sample of texts,
in half of its turns from nothing but what names a span, as in ``token =``.  So
it finds look-alikes that the patterns miss, such as account numbers that are no
valid card, and also keys and numbers of other forms that carry a known name.
Pattern spans always stay as they are.
"""

from __future__ import annotations

import math
import re
import string
from array import array
from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.llm.texts import text_function
from sparkwell.sources.tables import read_table

Span = tuple[str, int, int]

BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that only the field adds.
MORE_KINDS = ("account", "secret")
KINDS = BASE_KINDS + MORE_KINDS

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Earlier starts in a run of digits would match too, so a match starts where its run does.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT_OR_AT = re.compile(r"[0-9@]")

#: Neighbouring words with a digit or @, and what they are made of.
STRETCH = re.compile(r"(?<!\S)(?=\S*[0-9@])\S+(?:[^\S\n](?=\S*[0-9@])\S+)*")
ATOM = re.compile(r"[^\W_]+|[^\s]")
HEX = re.compile(r"(?=.*[0-9])(?=.*[a-fA-F])[0-9a-fA-F]{24,}")
LONG_NUMBER = re.compile(r"(?<![0-9])[0-9]{12,19}(?![0-9])")
MOST_ATOMS = 16
#: A name right before a span, as in ``token: "``.
NAME = re.compile(r"([^\W\d_]{2,20})[^\S\n]?[:=#][^\S\n]?[\"']?\Z")
NAME_CHARS = 26

#: The field learns from at most this many different texts and passages of them.
SAMPLE_TEXTS = 250
SAMPLE_PASSAGES = 2000
PASSAGE_CHARS = 300
#: Dates, times, years and amounts, taught as nobody's data.
EVERYDAY = ("on 2024-01-05 at 12:30", "since 31.12.1999", "from 10/11/2023 to 12/11/2023", "about 1,250,000 of 3.14159", "in 2019-2020")
ROUNDS = 20
STEP = 0.3


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in string.digits)


def base_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping pattern matches of each kind, less those that fail the kind's check."""
    if not DIGIT_OR_AT.search(text):
        return []
    found: list[Span] = []
    end, at = 0, text.find("@")
    after_last = 0
    while at >= 0:
        lead = text[max(end, after_last) : at]
        start = at - len(lead) + len(lead.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            end = domain.end()
            found.append(("email", start, end))
        after_last = at + 1
        at = text.find("@", after_last)
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _overlaps(spans: list[Span], start: int, end: int) -> bool:
    return any(a < end and start < b for _, a, b in spans)


def sure_spans(text: str) -> list[Span]:
    """Spans to learn from: pattern matches, other long numbers as accounts, long hexadecimal keys as secrets."""
    sure = base_spans(text)
    for kind, pattern in (("secret", HEX), ("account", LONG_NUMBER)):
        sure += [(kind, *m.span()) for m in pattern.finditer(text) if not _overlaps(sure, *m.span())]
    return sure


@lru_cache(maxsize=50_000)
def _shape(atom: str) -> str:
    """What an atom looks like: digits with their number, a key, a word, or the sign itself."""
    if atom.isdigit():
        return f"9{min(len(atom), 20)}"
    if len(atom) >= 16 and any(c.isdigit() for c in atom):
        return "key"
    return "a" if atom.isalnum() else atom


Atom = tuple[int, int, str, bool, bool, str]
#: What a candidate span is scored by: its atoms' shapes, whether text is joined to it on either side, its name.
Look = tuple[tuple[str, ...], bool, bool, str]


def atoms(text: str, start: int, end: int) -> Iterator[Atom]:
    """Start, end and shape of every atom, whether others are joined to it before and after, and what names it."""
    for found in ATOM.finditer(text, start, end):
        first, last = found.span()
        before, after, next_one = text[first - 1 : first] if first else "", text[last : last + 1], text[last + 1 : last + 2]
        name = NAME.search(text[max(0, first - NAME_CHARS) : first])
        yield (first, last, _shape(found[0]), before.isalnum() or before in ("@", ".", "+", "-", "/"),
               after.isalnum() or after == "@" or after in (".", "-", "/") and next_one.isalnum(), name[1].lower() if name else "")


def looks(recent: deque[Atom] | list[Atom]) -> Iterator[tuple[int, Look]]:
    """The candidate spans that end with the last of the ``recent`` atoms, shortest first, with their lengths."""
    shapes: tuple[str, ...] = ()
    for atom in reversed(recent):
        shapes = (atom[2], *shapes)
        yield len(shapes), (shapes, atom[3], recent[-1][4], atom[5])


@lru_cache(maxsize=50_000)
def _features(look: Look, by_name: bool = False) -> tuple[str, ...]:
    """Features of a whole candidate span; with ``by_name`` only the name and borders of those that have a name."""
    shapes, joined_before, joined_after, name = look
    if by_name and name:
        return (f"name {name}, joined {joined_before or joined_after}, ends in a sign {not shapes[-1].isalnum()}",)
    digits = sum(int(shape[1:]) for shape in shapes if shape[0] == "9" and len(shape) > 1)
    signs = "".join(shape for shape in shapes if len(shape) == 1 and not shape.isalnum())
    return ("any", f"joined before {joined_before}", f"joined after {joined_after}", f"digits {min(digits, 20)}", f"short {digits < 8}", f"signs {signs[:12]}", f"first {shapes[0][:1]}",
            f"last {shapes[-1][:1]}", f"atoms {len(shapes)}", f"@ {shapes.count('@')}", f"key {'key' in shapes}")


def _add(total: float, more: float) -> float:
    high, low = max(total, more), min(total, more)
    return high if low == -math.inf else high + math.log1p(math.exp(low - high))


class SpanField:
    """Weights of span features by kind; what lies outside all spans scores zero."""

    def __init__(self):
        self.weights: dict[tuple[str, str], float] = defaultdict(float)

    def scores(self, look: Look, by_name: bool = False) -> tuple[float, ...]:
        """A candidate's score as each of ``KINDS``."""
        get, features = self.weights.get, _features(look, by_name)
        return tuple(sum(get((kind, feature), 0.0) for feature in features) for kind in KINDS)

    def learn(self, passage: str, sure: list[Span], by_name: bool = False) -> None:
        """A step up the likelihood of each stretch's sure spans, by sums over all segmentations."""
        for stretch in STRETCH.finditer(passage):
            parts = list(atoms(passage, *stretch.span()))
            n = len(parts)
            spans = [[(last + 1 - length, look, self.scores(look, by_name))
                      for length, look in looks(parts[max(0, last + 1 - MOST_ATOMS) : last + 1])] for last in range(n)]
            ahead, behind = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
            for last in range(n):
                total = ahead[last]
                for first, _, kinds in spans[last]:
                    for score in kinds:
                        total = _add(total, ahead[first] + score)
                ahead[last + 1] = total
            for last in range(n - 1, -1, -1):
                behind[last] = _add(behind[last], behind[last + 1])
                for first, _, kinds in spans[last]:
                    for score in kinds:
                        behind[first] = _add(behind[first], behind[last + 1] + score)
            for last in range(n):
                for first, look, kinds in spans[last]:
                    for kind, score in zip(KINDS, kinds):
                        chance = math.exp(min(0.0, ahead[first] + score + behind[last + 1] - ahead[n]))
                        step = STEP * (((kind, parts[first][0], parts[last][1]) in sure) - chance)
                        if abs(step) > 1e-4:
                            for feature in _features(look, by_name):
                                self.weights[kind, feature] += step

    def best_scores(self, look: Look) -> tuple[float, ...]:
        """The higher of what a candidate's form and its name speak for."""
        return tuple(map(max, self.scores(look), self.scores(look, by_name=True)))

    def finder(self) -> Callable[[str, list[Span]], list[Span]]:
        """A function from a text and its pattern spans to the spans that the field adds.

        What looks like a base kind but failed its pattern counts as an account."""
        scores = lru_cache(maxsize=50_000)(self.best_scores)

        def more_spans(text: str, base: list[Span]) -> list[Span]:
            if not DIGIT_OR_AT.search(text):
                return []
            taken = joined_ranges(base)
            return [(kind if kind in MORE_KINDS else "account", start, end)
                    for stretch in STRETCH.finditer(text) for kind, start, end in best_spans(text, *stretch.span(), taken, scores)]

        return more_spans


def joined_ranges(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Starts and ends of what the spans cover, in order and without overlaps."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end in sorted(span[1:] for span in spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def best_spans(text: str, start: int, end: int, taken: tuple[list[int], list[int]],
               scores: Callable[[Look], tuple[float, ...]]) -> list[Span]:
    """The best segmentation of a stretch into spans that leave the ``taken`` ranges alone.

    Only the last ``MOST_ATOMS`` atoms are held with their candidates; of all earlier ones, a few numbers each."""
    recent: deque[Atom] = deque(maxlen=MOST_ATOMS)
    totals = deque([0.0], maxlen=MOST_ATOMS + 1)
    starts, ends, lengths, kinds = array("q"), array("q"), array("b"), array("b")
    for atom in atoms(text, start, end):
        at = bisect_right(taken[0], atom[1] - 1) - 1
        if at >= 0 and taken[1][at] > atom[0]:
            recent.clear()
        else:
            recent.append(atom)
        total, length, kind = totals[-1], 1, -1
        for size, look in looks(recent):
            for number, score in enumerate(scores(look)):
                if totals[-size] + score > total:
                    total, length, kind = totals[-size] + score, size, number
        totals.append(total)
        for column, value in zip((starts, ends, lengths, kinds), (atom[0], atom[1], length, kind)):
            column.append(value)
    found, last = [], len(starts)
    while last:
        first = last - lengths[last - 1]
        if kinds[last - 1] >= 0:
            found.append((KINDS[kinds[last - 1]], starts[first], ends[last - 1]))
        last = first
    return found


def passages(text: str) -> list[str]:
    """Every stretch of a text with what stands before it; long ones up to the last space in ``PASSAGE_CHARS``."""
    found = []
    for stretch in STRETCH.finditer(text):
        start, end = stretch.span()
        if end - start > PASSAGE_CHARS:
            space = text.rfind(" ", start, start + PASSAGE_CHARS)
            end = space if space > 0 else start + PASSAGE_CHARS
        lead = DIGIT_OR_AT.split(text[max(0, start - NAME_CHARS) : start])[-1]
        found.append(lead + text[start:end])
    return found


def fit_span_field(docs: DataFrame, sample: int = SAMPLE_TEXTS, most_passages: int = SAMPLE_PASSAGES) -> SpanField:
    """Learn from passages with digits or @ of ``sample`` different texts, those that hash lowest.

    Texts of any length take part; ``most_passages`` bounds what reaches the driver."""
    rows = docs.where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("text").alias("hash"))
    # Tasks compare hashes and cut the chosen texts into passages.
    last = rows.select("hash").distinct().orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
    cut = text_function(lambda: lambda texts: pa.array(list(map(passages, texts)), pa.list_(pa.string())), "array<string>", pa.list_(pa.string()))
    chosen = rows.where(F.col("hash") <= F.lit(last).cast("bigint")).select(F.explode(cut("text")).alias("passage")).distinct()
    lessons = [row.passage for row in chosen.orderBy(F.xxhash64("passage"), "passage").limit(most_passages).collect()]
    field = SpanField()
    for turn in range(ROUNDS):
        for passage in lessons:
            field.learn(passage, sure_spans(passage), by_name=turn % 2 == 0)
        for passage in EVERYDAY if lessons else ():
            field.learn(passage, [])
    field.weights = {key: weight for key, weight in field.weights.items() if abs(weight) > 1e-3}
    return field


SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"
SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))


def personal_spans(field: SpanField):
    """Column function: text to its spans (``SPANS``) by kind, then start, in characters; none for NULL and empty texts."""

    def setup():
        more_spans = field.finder()

        def find(text: str) -> list[dict]:
            base = base_spans(text)
            spans = [(*span, True) for span in base] + [(*span, False) for span in more_spans(text, base)]
            spans.sort(key=lambda span: (KINDS.index(span[0]), span[1]))
            return [dict(zip(("kind", "start", "end", "base"), span)) for span in spans]

        return lambda texts: pa.array(list(map(find, texts)), SPANS_TYPE)

    return text_function(setup, SPANS, SPANS_TYPE)


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of spans that overlap, the earliest counts."""
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))

    def put(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["end"] + 1, span["start"] - done["end"])
        new = F.concat(done["text"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.when(span["start"] < done["end"], F.struct(done["text"].alias("text"), F.greatest(done["end"], span["end"]).alias("end"))).otherwise(
            F.struct(new.alias("text"), span["end"].alias("end"))
        )

    return F.aggregate(in_order, start, put, lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of pattern matches of each kind, their hash, and all spans of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(fit_span_field(docs))("text").alias("found"))
    base = F.filter("found", lambda span: span["base"])

    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans")
    )
