"""Words and word shingles of Arrow text columns as 64-bit hashes.

Hashing runs over the raw UTF-8 bytes of many documents at once with numpy,
so no Python object is made per word.  Documents are taken in slices of a
bounded number of bytes; only a single document larger than that makes a
slice larger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20  # a worker keeps the memory of its largest batch, and an executor has several workers

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_RADIX = int(_rng.integers(1, 2**62)) * 2 + 1
_RADIX_INVERSE = pow(_RADIX, -1, 2**64)

#: white space that separates words: U+0020 and U+0009 to U+000D
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True
#: every ASCII character but letters and digits
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = powers(_RADIX, SLICE_BYTES + 1), powers(_RADIX_INVERSE, SLICE_BYTES + 1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset at which each text starts (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of runs of texts of at most ``size`` bytes, or of one text."""
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word, in order; words end at separators and text ends."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    starts[cuts] = inside[cuts + 1]
    ends[cuts - 1] = inside[cuts]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per byte span; A-Z hash as a-z."""
    up, down = (_UP, _DOWN) if len(data) < len(_UP) else (
        powers(_RADIX, len(data) + 1), powers(_RADIX_INVERSE, len(data) + 1))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text the number of words before it (one more at the end)."""
    starts, ends = word_bounds(data, offsets, separators)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    weights = powers(_RADIX, size + 1)[1:]
    total = np.full(n, size, np.uint64)
    for i, weight in enumerate(weights):
        total += words[i: i + n] * weight
    return mix64(total)


def shingle_sets(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text, sorted, and the start of each text's set.

    A text of fewer words has its whole sequence as its only shingle, one
    without words has none.
    """
    counts = np.diff(first)
    windows = window_hashes(words, size)
    owner = np.repeat(np.arange(len(counts)), counts)
    whole = owner[: len(windows)] == owner[size - 1:] if len(windows) else np.zeros(0, bool)
    hashes, owners = windows[whole], owner[: len(windows)][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        single = np.array([window_hashes(words[first[i]: first[i + 1]], counts[i])[0] for i in short],
                          np.uint64)
        hashes, owners = np.concatenate([hashes, single]), np.concatenate([owners, short])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    if len(hashes):
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        hashes, owners = hashes[fresh], owners[fresh]
    return hashes, np.searchsorted(owners, np.arange(len(counts) + 1))


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by bytes, so that long texts don't add up; a limit already set stays."""
    current = spark.conf.get(_BATCH_BYTES_SETTING, None)
    if current is None or int("".join(c for c in current if c.isdigit()) or 0) >= 2**31 - 1:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def annotate(rows: DataFrame, text: str, results: StructType,
             compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``rows`` plus the columns ``results``, computed from the text column in Arrow batches.

    All columns of ``rows`` pass through untouched, whatever their names and
    values; one that has the name of a result is replaced by it.
    """
    bound_batches(rows.sparkSession)
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                         F.col(f"`{text}`").cast("string").alias("text"))
    schema = StructType([packed.schema["row"], *(StructField(f"_{f.name}", f.dataType) for f in results)])
    names = schema.names

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *compute(batch.column(1))], names)

    out = packed.mapInArrow(run, schema)
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in results.names]
    return out.select(*kept, *[F.col(f"_{c}").alias(c) for c in results.names])


def same_row(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    """Join condition: all ``names`` agree, nulls included."""
    cond = F.lit(True)
    for c in names:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond
