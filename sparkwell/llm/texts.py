"""Column functions that hand whole texts to Python in small groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import functions as F

ROWS_AT_ONCE = 256


def array_function(setup: Callable[[], Callable[[pa.Array], pa.Array]], returns: str, arrow_type: pa.DataType):
    """A column function that turns at most ``ROWS_AT_ONCE`` values at a time.

    ``setup`` runs once per task and returns a function from an Arrow array to
    one of the same length and of ``arrow_type``, which ``returns`` names in
    Spark's words.  The frame's other columns never leave the JVM.
    """

    @F.arrow_udf(returns)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = setup()
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                yield convert(batch.slice(start, ROWS_AT_ONCE)).cast(arrow_type)

    return apply


def text_function(setup: Callable[[], Callable[[list[str]], pa.Array]], returns: str, arrow_type: pa.DataType):
    """The same for a function from a list of texts; NULL counts as the empty text."""

    def on_arrays() -> Callable[[pa.Array], pa.Array]:
        convert = setup()
        return lambda texts: convert([text or "" for text in texts.to_pylist()])

    return array_function(on_arrays, returns, arrow_type)


def shrink():
    """Column function: text to compressed bytes, for texts that are about to be shuffled."""

    def setup():
        compress = zstandard.ZstdCompressor(level=3).compress
        return lambda texts: pa.array([compress(text.encode()) for text in texts], pa.binary())

    return text_function(setup, "binary", pa.binary())


def restore():
    """Column function: what ``shrink`` made back to text; NULL stays."""

    def setup():
        inflate = zstandard.ZstdDecompressor().decompress
        return lambda packed: pa.array([raw if raw is None else inflate(raw).decode() for raw in packed.to_pylist()], pa.string())

    return array_function(setup, "string", pa.string())
