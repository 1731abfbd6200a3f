"""Find benchmark items in training text: BM25 with block-max WAND, then overlap checks.

The test items form a small inverted index that every task holds.  Each passage
of each document is a query against it.  Scores are divided by what an item
scores against itself, so one threshold serves items of any length.  Items are
indexed in blocks; a block is skipped if the largest scores in it of a passage's
words can't add up to the threshold, and within the others the same bound tells
which items can be passed over.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.llm.texts import text_function
from sparkwell.sources.tables import read_table

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?\n])\s*(?=\S)")
K1, B = 1.2, 0.75
#: Weight of words that half of the items or more have; it keeps every item findable.
LEAST_RARITY = 0.01
#: Least share of an item's own score for a passage to be checked.
RETRIEVE = 0.6
SHINGLE_WORDS = 5
OVERLAP = 0.8
PART_OVERLAP = 0.5
#: Items of a block, unless that makes more than ``MOST_BLOCKS``.
BLOCK_ITEMS = 4
MOST_BLOCKS = 64
PASSAGES_AT_ONCE = 64
#: The index is held by every task; larger benchmarks must be searched in parts.
MOST_ITEM_CHARS = 64 * 2**20

FOUND = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"
FOUND_TYPE = pa.list_(pa.struct([
    ("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64()),
]))


def _shingles(words: list[int], size: int = SHINGLE_WORDS) -> list[tuple[int, ...]]:
    return list(zip(*(words[at:] for at in range(size))))


def _shared(words: list[int], passage: list[int], size: int) -> tuple[float, np.ndarray]:
    """Share of the shingles of ``words`` that a passage has, and which words lie in one of them."""
    there = set(_shingles(passage, size))
    shared = [shingle in there for shingle in _shingles(words, size)]
    covered = np.zeros(len(words), bool)
    for at in np.flatnonzero(shared):
        covered[at : at + size] = True
    return sum(shared) / len(shared), covered


class BenchmarkIndex:
    """Postings of test items with the largest score of each block of postings."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = [WORD.findall(text.lower()) for _, text in items]
        self.ids = [item_id for item_id, _ in items]
        self.word_ids = {word: at for at, word in enumerate(dict.fromkeys(word for text in texts for word in text), 1)}
        self.words = coded = [[self.word_ids[word] for word in text] for text in texts]
        self.question_words = [len(text) - self._answer_words(item) for (_, item), text in zip(items, texts)]
        self.longest = max(map(len, coded), default=0)
        mean = sum(map(len, coded)) / max(1, len(coded))
        held = Counter(word for text in coded for word in set(text))
        self.block_items = max(BLOCK_ITEMS, -(-len(items) // MOST_BLOCKS))
        #: By block and word: items in order, each with the word's score.
        self.postings: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.most = np.zeros((len(self.word_ids) + 1, -(-len(items) // self.block_items)), np.float32)
        for at, text in enumerate(coded):
            weight = {
                word: max(LEAST_RARITY, math.log((len(items) - held[word] + 0.5) / (held[word] + 0.5)))
                * n * (K1 + 1) / (n + K1 * (1 - B + B * len(text) / mean))
                for word, n in Counter(text).items()
            }
            whole, block = sum(weight.values()), at // self.block_items
            for word, score in weight.items():
                self.postings.setdefault((block, word), []).append((at, score / whole))
                self.most[word, block] = max(self.most[word, block], score / whole)

    @staticmethod
    def _answer_words(text: str) -> int:
        """Words in the last sentence, an item's answer.

        A single sentence is a question only, and a last one shorter than a shingle is part of the question:
        one changed word could leave nothing of it.
        """
        cut = SENTENCE_END.split(text.strip())
        words = len(WORD.findall(cut[-1])) if len(cut) > 1 else 0
        return words if words >= SHINGLE_WORDS else 0

    def search(self, words: set[int], block: int, threshold: float = RETRIEVE) -> list[tuple[int, float]]:
        """Items of a block that score at least ``threshold`` against a passage's words, by WAND."""
        cursors = [[rows[0][0], 0, rows, self.most[word, block]] for word in words if (rows := self.postings.get((block, word)))]
        found = []
        while True:
            cursors.sort(key=lambda cursor: cursor[0])
            bound, pivot = 1e-6, None
            for item, _, _, most in cursors:
                bound += most
                if bound >= threshold:
                    pivot = item
                    break
            if pivot is None:
                return found
            if cursors[0][0] == pivot:
                score = sum(rows[at][1] for item, at, rows, _ in cursors if item == pivot)
                if score >= threshold:
                    found.append((pivot, score))
                pivot += 1
            for cursor in cursors:
                while cursor[1] < len(cursor[2]) and cursor[2][cursor[1]][0] < pivot:
                    cursor[1] += 1
            cursors = [[rows[at][0], at, rows, most] for _, at, rows, most in cursors if at < len(rows)]

    def find(self, text: str) -> list[dict]:
        """Items whose question and answer a text holds, each with its best passage's figures."""
        get = self.word_ids.get
        codes = np.array([get(word, 0) for word in WORD.findall(text.lower())], np.int64)
        best: dict[int, dict] = {}
        for start, end, block in self._passages(codes):
            passage = codes[start:end].tolist()
            for item, score in self.search(set(passage), block):
                row = self._overlap(item, passage)
                if row and score > best.get(self.ids[item], {"score": 0})["score"]:
                    best[self.ids[item]] = {"item_id": self.ids[item], "score": score, **row}
        return [best[item_id] for item_id in sorted(best)]

    def _passages(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Borders of each passage and a block of items that its words could find.

        Passages overlap by the longest item's length, so each occurrence of an item lies whole in one.
        """
        if not codes.any():
            return
        stride = max(1, self.longest // 2)
        width = self.longest + stride
        order = np.argsort(codes, kind="stable")
        before = np.full(len(codes) + width, len(codes))
        before[order] = -1
        same = codes[order[1:]] == codes[order[:-1]]
        before[order[1:][same]] = order[:-1][same]
        padded = np.append(codes, np.zeros(width, np.int64))
        starts = np.arange(0, max(1, len(codes) - self.longest + stride), stride)
        for some in np.split(starts, range(PASSAGES_AT_ONCE, len(starts), PASSAGES_AT_ONCE)):
            within = some[:, None] + np.arange(width)
            within = np.minimum(within, len(padded) - 1)
            once = np.where(before[within] < some[:, None], padded[within], 0)
            for at, block in np.argwhere(self.most[once].sum(1) >= RETRIEVE - 1e-3).tolist():
                yield int(some[at]), int(some[at]) + width, block

    def _overlap(self, item: int, passage: list[int]) -> dict | None:
        """Shares of the question's words in shared shingles and of the answer's in shared pairs; None if too few are shared."""
        words, cut = self.words[item], self.question_words[item]
        shared, covered = _shared(words, passage, min(SHINGLE_WORDS, len(words)))
        if shared < OVERLAP:
            return None
        question = answer = float(covered[:cut].mean()) if cut else 1.0
        if cut < len(words):
            # Around a changed word, whole shingles would miss most of a short answer.
            answer = float(_shared(words, passage, 2)[1][cut:].mean())
        if min(question, answer) < PART_OVERLAP:
            return None
        return {"question_overlap": question, "answer_overlap": answer}


def benchmark_index(items: DataFrame) -> BenchmarkIndex:
    """Index ``items`` (item_id, text); those without an id or a word are left out."""
    rows = items.where("item_id is not null and text is not null").select("item_id", "text")
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MOST_ITEM_CHARS:
        raise ValueError(f"the benchmark has {size} characters, over {MOST_ITEM_CHARS}; search it in parts")
    return BenchmarkIndex([(row.item_id, row.text) for row in rows.distinct().orderBy("item_id", "text").collect() if WORD.search(row.text)])


def leaks(docs: DataFrame, items: DataFrame):
    """Column function: text to the benchmark items that it holds (``FOUND``); none for NULL and empty texts.

    An item counts as held where one passage has at least ``OVERLAP`` of its five-word shingles, and at least
    ``PART_OVERLAP`` of the question's words and of the answer's lie in what is shared.
    """
    index = docs.sparkSession.sparkContext.broadcast(benchmark_index(items))

    def setup():
        find = index.value.find
        return lambda texts: pa.array([find(text) for text in texts], FOUND_TYPE)

    return text_function(setup, FOUND, FOUND_TYPE)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document and benchmark item that it holds, with the item's relative score and overlaps."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.explode(found("text")).alias("leak")).select("doc_id", "leak.*")
