"""Language-model scores by prediction by partial matching (PPM) over bytes.

A trie of byte contexts, up to ``ORDER`` bytes deep, is counted over all texts
that may be learnt from.  A byte's probability is taken in the longest context
that has seen it; every shorter step costs an escape (method D: each byte that
has followed a context gives half a count to it) and leaves out the bytes that
the longer context has already ruled out.

The trie and the word counts grow with the corpus, so neither is broadcast.
Documents stored together form a block; each block names the grams and words
that it holds, and gets back the figures of just those.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwell.context import new_output_dir
from sparkwell.sources.tables import read_table

ORDER = 5
#: Contexts of this many bytes and fewer are counted in one small table.
SHORT = 2
#: Grams scored at once.
GRAMS_AT_ONCE = 4096
#: A byte that UTF-8 never uses: it stands before a text and ends it.
EDGE = 0xFF
#: The end token of word counts; no word is a blank.
END_WORD = b" "
TEXTS_AT_ONCE = 128
SYMBOLS = 256
#: Grams held by a block's counter before it adds up equal ones.
MOST_GRAMS = 2_000_000
PACKED_ROWS = 500_000


def grams(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's bytes with the ``ORDER`` bytes before them, as integers, and where each text starts among them."""
    lead = bytes([EDGE]) * ORDER
    data = np.frombuffer(b"".join(lead + text + lead[:1] for text in raw), np.uint8).astype(np.int64)
    codes = np.zeros(max(0, len(data) - ORDER), np.int64)
    for at in range(ORDER + 1):
        codes = (codes << 8) | data[at : len(data) - ORDER + at]
    lengths = np.fromiter((len(text) + 1 for text in raw), np.int64, len(raw))
    lead_at = np.cumsum(lengths + ORDER) - lengths - ORDER
    in_text = np.ones(len(data), bool)
    for at in range(ORDER):
        in_text[lead_at + at] = False
    return codes[in_text[ORDER:]], np.cumsum(lengths) - lengths


def words(text: bytes) -> list[bytes]:
    """Words in small letters (A-Z only), then the end token."""
    found = text.lower().split()
    found.append(END_WORD)
    return found


def _chunks(docs: pa.Table):
    for start in range(0, len(docs), TEXTS_AT_ONCE):
        part = docs.slice(start, TEXTS_AT_ONCE)
        yield part, [(text or "").encode() for text in part["text"].to_pylist()]


class _Block:
    """Counts of the grams and words of one block's texts."""

    def __init__(self, name: int):
        self.name = name
        self.words: Counter = Counter()
        self.codes, self.counts = [np.array([], np.int64)], [np.array([], np.int64)]

    def add(self, docs: pa.Table) -> None:
        for part, raw in _chunks(docs):
            learn = part["learn"].to_pylist()
            for wanted in (True, False):
                texts = [text for text, flag in zip(raw, learn) if flag is wanted]
                code, count = np.unique(grams(texts)[0], return_counts=True)
                self.codes.append(code)
                self.counts.append(count if wanted else np.zeros_like(count))
                for text in texts:
                    self.words.update(words(text) if wanted else dict.fromkeys(words(text), 0))
            if sum(map(len, self.codes)) > MOST_GRAMS:
                self.merge()

    def merge(self) -> None:
        code, at = np.unique(np.concatenate(self.codes), return_inverse=True)
        self.counts = [np.bincount(at, np.concatenate(self.counts), len(code)).astype(np.int64)]
        self.codes = [code]

    def rows(self) -> pa.RecordBatch:
        self.merge()
        code, n = self.codes[0], len(self.codes[0]) + len(self.words)
        gram = np.concatenate([code, np.zeros(len(self.words), np.int64)])
        counts = np.fromiter(self.words.values(), np.int64, len(self.words))
        columns = [
            pa.array(np.full(n, self.name, np.int32)),
            pa.array(gram, mask=np.arange(n) >= len(code)),
            pa.array([None] * len(code) + list(self.words), pa.binary()),
            pa.array(np.concatenate([self.counts[0], counts])),
        ]
        return pa.RecordBatch.from_arrays(columns, ["block", "gram", "word", "count"])


def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each block holds: its grams and words, and how often its learnable texts have them (may be zero)."""
    held: _Block | None = None
    for batch in batches:
        blocks = batch["block"].to_numpy()
        borders = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for start, end in zip(borders, borders[1:]):
            if start == end:
                continue
            if held is None or held.name != blocks[start]:
                if held is not None:
                    yield held.rows()
                held = _Block(int(blocks[start]))
            held.add(pa.Table.from_batches([batch.slice(start, end - start)]))
    if held is not None:
        yield held.rows()


class ShortContexts:
    """How often each byte follows each context of up to ``SHORT`` bytes; at most 256 ** 3 counts."""

    def __init__(self, code: np.ndarray, count: np.ndarray):
        order = np.argsort(code)
        self.code, self.count = np.append(code[order], -1), np.append(count[order], 0)

    def seen(self, context: np.ndarray, length: int) -> np.ndarray:
        """A row of 256 counts for every context of ``length`` bytes."""
        if length == SHORT:
            wanted = context[:, None] * SYMBOLS + np.arange(SYMBOLS)
            at = np.searchsorted(self.code[:-1], wanted)
            return np.where(self.code[at] == wanted, self.count[at], 0)
        code = self.code[:-1] & (SYMBOLS ** (length + 1) - 1)
        table = np.bincount(code, self.count[:-1], SYMBOLS ** (length + 1)).astype(np.int64)
        return table.reshape(-1, SYMBOLS)[context]


def log_probabilities(gram: np.ndarray, count: np.ndarray, short: ShortContexts) -> np.ndarray:
    """log10 probability of each gram's last byte.

    ``gram`` must hold all counted grams with the same ``SHORT + 1`` bytes before the last; those that
    were never counted have count zero.
    """
    symbol = gram & 0xFF
    context, here = np.unique(gram >> 8, return_inverse=True)
    seen = np.zeros((len(context), SYMBOLS), np.int64)
    seen[here, symbol] = count
    score, waiting = np.zeros(len(gram)), np.ones(len(gram), bool)
    left = seen
    for length in range(ORDER, -1, -1):
        kinds, total = (left > 0).sum(1), left.sum(1)
        own = left[here, symbol]
        hit = waiting & (own > 0)
        score[hit] += np.log10((own[hit] - 0.5) / total[here[hit]])
        waiting &= ~hit
        escape = waiting & (total[here] > 0)
        score[escape] += np.log10(0.5 * kinds[here[escape]] / total[here[escape]])
        if length:
            # A shorter context may serve several longer ones, each of which rules out other bytes.
            shorter, up = np.unique(context & (SYMBOLS ** (length - 1) - 1), return_inverse=True)
            if length - 1 > SHORT:
                below = np.zeros((len(shorter), SYMBOLS), np.int64)
                np.add.at(below, up, seen)
            else:
                below = short.seen(shorter, length - 1)
            if length == ORDER:
                ruled_out, parent = seen > 0, up
            else:
                ruled_out, parent = (seen > 0)[parent], up[parent]
            left = np.where(ruled_out, 0, below[parent])
            context, seen = shorter, below
    never = SYMBOLS - (seen > 0).sum()
    score[waiting] -= np.log10(max(1, never))
    return score


PACKED = "block int, packed binary"


def pack_blocks(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Each table's rows of a block as one compressed value, so that less is moved."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for table in tables:
        order = [(name, "ascending") for name in ("block", "gram") if name in table.column_names]
        table = table.sort_by(order)
        blocks = table["block"].to_numpy()
        borders = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for start, end in zip(borders, borders[1:]):
            sink = pa.BufferOutputStream()
            part = table.slice(start, end - start).drop_columns("block").combine_chunks()
            with pa.ipc.new_stream(sink, part.schema, options=options) as out:
                out.write_table(part)
            columns = [pa.array([blocks[start]], pa.int32()), pa.array([sink.getvalue().to_pybytes()])]
            yield pa.RecordBatch.from_arrays(columns, ["block", "packed"])


def _each_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return pack_blocks(pa.Table.from_batches([batch]) for batch in batches if len(batch))


def _some_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack many batches together: their rows come in no order of blocks."""

    def gathered():
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) > PACKED_ROWS:
                yield pa.Table.from_batches(held)
                held = []
        if sum(map(len, held)):
            yield pa.Table.from_batches(held)

    return pack_blocks(gathered())


def _unpack(packed: pa.Table) -> Iterator[pa.Table]:
    for value in packed["packed"]:
        yield pa.ipc.open_stream(value.as_buffer()).read_all()


def score_block(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Scores of a block's texts from the figures of its grams and words; a last row counts words first seen here."""
    known = pa.concat_tables(_unpack(known))
    is_gram = pc.is_valid(known["gram"])
    trie, lexicon = known.filter(is_gram), known.filter(pc.invert(is_gram))
    code, value = trie["gram"].to_numpy(), trie["value"].to_numpy()
    order = np.argsort(code)
    code, value = code[order], value[order].astype(np.float64)
    counts = dict(zip(lexicon["word"].to_pylist(), lexicon["count"].to_pylist()))
    rows: dict[str, list] = {name: [] for name in SCORES.names}
    for part, raw in (chunk for table in _unpack(docs) for chunk in _chunks(table)):
        codes, starts = grams(raw)
        rows["score"] += np.add.reduceat(value[np.searchsorted(code, codes)], starts).tolist()
        rows["doc_id"] += part["doc_id"].to_pylist()
        rows["learn"] += part["learn"].to_pylist()
        for text in raw:
            found = np.array([counts[word] for word in words(text)])
            rows["n_tokens"].append(len(found))
            rows["n_known"].append(int((found > 0).sum()))
            rows["log_counts"].append(float(np.log10(found + 1).sum()))
            rows["new_words"].append(None)
    for name in rows:
        rows[name].append(len(pc.unique(lexicon.filter(lexicon["new"])["word"])) if name == "new_words" else None)
    return pa.table(rows, SCORES)


SCORES = pa.schema([
    ("doc_id", pa.int64()), ("learn", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
    ("log_counts", pa.float64()), ("score", pa.float64()), ("new_words", pa.int64()),
])


def _trie_scores(held: DataFrame) -> DataFrame:
    """``gram`` and its log10 probability, for all grams of any block.

    Grams that share the bytes before the last are scored together; such contexts are spread over buckets.
    """
    spark = held.sparkSession
    totals = held.where("gram is not null").groupBy("gram").agg(F.sum("count").alias("count"))
    counted = totals.groupBy(F.expr(f"gram & {SYMBOLS ** (SHORT + 1) - 1}").alias("code")).agg(F.sum("count").alias("count"))
    rows = counted.where("count > 0").toArrow()
    short = spark.sparkContext.broadcast(ShortContexts(rows["code"].to_numpy(), rows["count"].to_numpy()))

    def score(bucket: pa.Table) -> pa.Table:
        gram, count = bucket["gram"].to_numpy(), bucket["count"].to_numpy()
        context = (gram >> 8) & (SYMBOLS ** (SHORT + 1) - 1)
        order = np.argsort(context)
        gram, count, context = gram[order], count[order], context[order]
        borders = np.flatnonzero(np.diff(context)) + 1
        cuts = [0, *borders[np.flatnonzero(np.diff(borders // GRAMS_AT_ONCE, prepend=0))].tolist(), len(gram)]
        parts = [log_probabilities(gram[a:b], count[a:b], short.value) for a, b in zip(cuts, cuts[1:]) if a < b]
        return pa.table({"gram": gram, "value": np.concatenate(parts).astype(np.float32)})

    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    context = F.expr(f"(gram >> 8) & {SYMBOLS ** (SHORT + 1) - 1}")
    by_context = totals.withColumn("bucket", F.pmod(F.hash(context), F.lit(buckets))).groupBy("bucket")
    return by_context.applyInArrow(score, "gram bigint, value float")


def stored_together() -> Column:
    """Names the stored part of a file that a row is read from; only for frames that come straight from a scan."""
    return F.hash(F.input_file_name(), F.input_file_block_start())


def ppm_scores(docs: DataFrame, learn: Column, block: Column) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by a trie learnt from the rows where ``learn`` is true.

    ``block`` deals the documents into parts that fit into a task; the fewer different blocks neighbouring
    rows have, the less is moved.  Returns doc_id, learn, n_tokens, n_known, train_tokens, base_score (add-one
    word model) and score, the log10 probability of the text's bytes and its end.  NULL texts count as empty;
    they still have their end.
    """
    spark = docs.sparkSession
    dealt = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"), block.alias("block"))
    folder = new_output_dir(spark, "ppm")
    dealt.mapInArrow(count_blocks, "block int, gram bigint, word binary, count bigint").write.parquet(folder)
    held = spark.read.parquet(folder)
    train_tokens = held.where("word is not null").agg(F.sum("count")).first()[0] or 0

    everywhere = Window.partitionBy("word")
    first_here = (F.min("block").over(everywhere) == F.col("block")) & (F.sum("count").over(everywhere) > 0)
    lexicon = held.where("word is not null").select(
        "block", F.lit(None).cast("bigint").alias("gram"), "word",
        F.lit(None).cast("float").alias("value"), F.sum("count").over(everywhere).alias("count"), first_here.alias("new"),
    )
    trie = held.where("gram is not null").select("block", "gram").join(_trie_scores(held), "gram")
    trie = trie.select("block", "gram", F.lit(None).cast("binary").alias("word"), "value",
                       F.lit(None).cast("bigint").alias("count"), F.lit(None).cast("boolean").alias("new"))

    types = "doc_id bigint, learn boolean, n_tokens bigint, n_known bigint, log_counts double, score double, new_words bigint"
    known = lexicon.unionByName(trie).mapInArrow(_some_batches, PACKED)
    texts = dealt.mapInArrow(_each_batch, PACKED)
    scored = texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score_block, types).checkpoint()
    vocabulary = scored.agg(F.sum("new_words")).first()[0] or 0
    unit = F.log10(F.lit(float(train_tokens + vocabulary + 1)))
    return scored.where("n_tokens is not null").select(
        "doc_id", "learn", "n_tokens", "n_known", F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * unit).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model learnt from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = ppm_scores(docs, ~held_out, stored_together())
    return scores.withColumn("held_out", ~F.col("learn")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
