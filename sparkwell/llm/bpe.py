"""Byte-level BPE encoding and decoding with a segment tree per word piece.

A text is cut into pieces by a split pattern and each piece is encoded on its
own.  The leaves of a piece's segment tree are its byte positions; a leaf
holds the rank of the pair that starts there, so the root names the leftmost
pair of minimum rank.  A merge changes three leaves (the merged pair, its
right half, the live neighbour on the left) and their ancestors only.  The
trees of many pieces are kept in one array and merged side by side.  The tree
of a short piece is a root right above its leaves.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.llm.texts import array_function, text_function
from sparkwell.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

NO_PAIR = np.int64(2**62)
TREE_CELLS = 2**19
#: Up to this many bytes the smallest leaf is found faster than the ancestors of a leaf are kept.
SHORT_PIECE = 32
#: Memory for the ids of parts seen before, and the longest part that is kept there.
REMEMBERED_BYTES = 80_000_000
LONGEST_REMEMBERED = 64
#: What a remembered part takes besides its characters and ids.
ENTRY_BYTES = 220


class Vocabulary:
    """Tokens by rank, and for every pair of tokens that joins to a token its rank."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, rank_lines.splitlines())}
        self.ranks = ranks
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.fromiter(map(len, tokens), np.int64, size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.size = size
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        self.known_before: dict[str, bytes] = {}

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of tokens that joins to a token, as one number, and that token's rank."""
        ranks, size = self.ranks, self.size
        pairs = sorted(
            (ranks[token[:cut]] * size + ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        )
        return np.array([p for p, _ in pairs] + [NO_PAIR]), np.array([r for _, r in pairs] + [NO_PAIR])

    @cached_property
    def byte_pairs(self) -> np.ndarray:
        """The rank of every pair of bytes, at 256 times the first plus the second."""
        return self.pair_rank(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256))

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, ranks = self.pairs
        pair = left * self.size + right
        at = np.searchsorted(pairs, pair)
        return np.where(pairs[at] == pair, ranks[at], NO_PAIR)

    def encode(self, texts: list[str]) -> pa.Array:
        """Token ids of each text."""
        split = [self._cut(text) for text in texts]
        new = set().union(*split) - self.known.keys()
        self.known.update((part, self.known_before[part]) for part in new & self.known_before.keys())
        self._learn(list(new - self.known.keys()))
        ids = [b"".join(map(self.known.__getitem__, parts)) for parts in split]
        self._forget(new)
        ends = np.cumsum([0] + [len(x) // 4 for x in ids])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def _forget(self, new: set[str]) -> None:
        """Drop new parts that are long, and once half the memory is full those not met since it last was."""
        for part in [part for part in new if len(part) > LONGEST_REMEMBERED]:
            del self.known[part]
            new.remove(part)
        added = sum(map(len, new)) + sum(map(len, map(self.known.__getitem__, new))) + ENTRY_BYTES * len(new)
        self.known_bytes += added
        if self.known_bytes > REMEMBERED_BYTES // 2:
            # One call's parts may take more than that by themselves.
            self.known_before = self.known if self.known_bytes <= REMEMBERED_BYTES else {}
            self.known = {}
            self.known_bytes = 0

    @staticmethod
    def _cut(text: str) -> list[str]:
        """Parts of a text that no piece crosses, as keys of ``known``.

        A space before a character that is not white space always starts a
        piece, so plain splitting finds most borders; such parts go without
        their leading space.  A text's first part has none and is marked by
        one.  White space before such a space ends the part before it.
        """
        first, *rest = BEFORE_WORD.split(text) if SPACE_RUN.search(text) else text.split(" ")
        return [" " + first, *rest]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Bytes of each list of token ids."""
        flat = ids.flatten().to_numpy()
        lengths = self.lengths[flat]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(self.starts[flat] - ends[:-1], lengths)
        source += np.arange(ends[-1])
        tokens = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        offsets = pa.py_buffer(ends[tokens].astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, offsets, pa.py_buffer(self.bytes[source])])

    def _learn(self, parts: list[str]) -> None:
        # Letters only: with its leading space such a part is one piece.
        words = [part for part in parts if part.isascii() and part.isalpha()]
        self.known.update(zip(words, self._piece_ids([b" " + word.encode() for word in words])))
        others = [part for part in parts if not (part.isascii() and part.isalpha())]
        cut = [SPLIT.findall(part[1:] if part[:1] == " " else " " + part) for part in others]
        pieces = list(set().union(*cut))
        ids = dict(zip(pieces, self._piece_ids([piece.encode() for piece in pieces])))
        self.known.update((part, b"".join(map(ids.__getitem__, cuts))) for part, cuts in zip(others, cut))

    def _piece_ids(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as 32-bit numbers in a row.  A piece that is a token has that token's id alone."""
        ids = [b""] * len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = 2
        while (lengths > width // 2).any() or width == 2:
            group = np.flatnonzero((lengths <= width) & ((lengths > width // 2) | (width == 2))).tolist()
            step = max(1, TREE_CELLS // width)
            for start in range(0, len(group), step):
                block = group[start : start + step]
                merged, counts = self._merge([pieces[i] for i in block], width)
                ends = (np.cumsum(counts) * 4).tolist()
                blob = merged.astype(np.int32).tobytes()
                for i, begin, end in zip(block, [0, *ends], ends):
                    ids[i] = blob[begin:end]
            width *= 2
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                ids[i] = np.int32(self.ranks[piece]).tobytes()
        return ids

    def _merge(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces of at most ``width`` bytes; the ids of all pieces in a row, and how many each has."""
        n = len(pieces)
        length = np.fromiter(map(len, pieces), np.int64, n)
        raw = np.array(pieces, f"S{width}").view(np.uint8).reshape(n, width)
        position = np.arange(width)
        live = position < length[:, None]
        ids = self.byte_ids[raw]
        before = np.tile(position - 1, (n, 1))
        after = np.tile(position + 1, (n, 1))
        rank = self.byte_pairs[raw[:, :-1].astype(np.int64) * 256 + raw[:, 1:]]
        leaves = np.full((n, width), NO_PAIR)
        leaves[:, :-1] = np.where((rank < NO_PAIR) & live[:, 1:], rank * width + position[:-1], NO_PAIR)
        put, roots = _short_trees(leaves) if width <= SHORT_PIECE else _trees(leaves)

        def pair_key(rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
            found = self.pair_rank(ids[rows, left], ids[rows, right])
            return np.where(found < NO_PAIR, found * width + left, NO_PAIR)

        rows = np.arange(n)
        while True:
            best = roots(rows)
            going = best < NO_PAIR
            rows, best = rows[going], best[going]
            if not rows.size:
                return ids[live], live.sum(1)
            at = best % width
            gone = after[rows, at]
            then = after[rows, gone]
            ids[rows, at] = best // width
            live[rows, gone] = False
            after[rows, at] = then
            put(rows, gone, NO_PAIR)
            more = then < length[rows]
            key = np.full(rows.size, NO_PAIR)
            before[rows[more], then[more]] = at[more]
            key[more] = pair_key(rows[more], at[more], then[more])
            put(rows, at, key)
            left = before[rows, at]
            has = left >= 0
            put(rows[has], left[has], pair_key(rows[has], left[has], at[has]))


def _trees(leaves: np.ndarray):
    """One segment tree a row: a function that sets a leaf of some rows, and one that gives their roots."""
    n, width = leaves.shape
    tree = np.concatenate([np.full_like(leaves, NO_PAIR), leaves], axis=1)
    level = width // 2
    while level:
        children = tree[:, 2 * level : 4 * level]
        tree[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])
        level //= 2
    cells = tree.reshape(-1)

    def put(rows: np.ndarray, leaf: np.ndarray, value: np.ndarray) -> None:
        root = rows * (2 * width)
        node = leaf + width
        cells[root + node] = value
        for _ in range(width.bit_length() - 1):
            node = node >> 1
            cells[root + node] = np.minimum(cells[root + 2 * node], cells[root + 2 * node + 1])

    return put, lambda rows: tree[rows, 1]


def _short_trees(leaves: np.ndarray):
    """The same for short rows, whose roots are found from the leaves when asked for."""
    by_place = np.ascontiguousarray(leaves.T)

    def put(rows: np.ndarray, leaf: np.ndarray, value: np.ndarray) -> None:
        by_place[leaf, rows] = value

    return put, lambda rows: by_place.min(0)[rows]


SPLIT = regex.compile(SPLIT_PATTERN)
SPACE_RUN = re.compile(r" \s")
BEFORE_WORD = regex.compile(r" (?=\S)")


@lru_cache(maxsize=2)
def vocabulary(rank_lines: bytes) -> Vocabulary:
    """Built once per Python process; a new task finds the pieces that earlier ones encoded."""
    return Vocabulary(rank_lines)


def rank_lines(spark: SparkSession, path: str) -> Broadcast:
    """The rank file (one ``base64 rank`` line per token), sent to every executor; its size is the vocabulary's."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(ranks: Broadcast):
    """Column function: text to array<int> of token ids.  NULL and empty texts have no ids."""
    return text_function(lambda: vocabulary(ranks.value).encode, "array<int>", pa.list_(pa.int32()))


def decoder(ranks: Broadcast):
    """Column function: array<int> of token ids to the bytes they stand for; no ids give no bytes."""
    return array_function(lambda: vocabulary(ranks.value).decode, "binary", pa.binary())


def with_token_digests(docs: DataFrame, ranks: Broadcast, text: str = "text") -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``, which equals the text's own hash.

    Columns of ``docs`` with these names are replaced.
    """
    added = ("token_ids", "n_tokens", "ids_sha256", "decoded_sha256")
    encoded = docs.select(*(c for c in docs.columns if c not in added), encoder(ranks)(F.col(text)).alias("token_ids"))
    return encoded.select(
        "*",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decoder(ranks)(F.col("token_ids")), 256).alias("decoded_sha256"),
    )


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, hash of the ids and hash of the decoded bytes of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ranks = rank_lines(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return with_token_digests(docs, ranks).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
