"""Token counts of whole documents under a byte-level BPE vocabulary.

Such a tokenizer first splits a text into pre-tokens and never merges across
them.  So a document's count is the sum of the pieces of its pre-tokens, and
a task encodes a pre-token when it first meets it and remembers the number.
Rows stay where they are read: nothing is shuffled or stored.
"""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelhouse.llm.arrow_text import bound_batches

#: how byte-level BPE splits texts
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: bytes that a task's remembered pre-tokens may take, about; beyond that it forgets them and starts anew
REMEMBERED_BYTES = 64 << 20
#: bytes that a remembered pre-token takes besides its characters, about
ENTRY_BYTES = 100
#: pre-tokens encoded at once
ENCODED_AT_ONCE = 10_000


def splitter(tokenizer: str):
    """Function from a text to its pre-tokens, for a tokenizer given as JSON text."""
    config = json.loads(tokenizer)
    split = config.get("pre_tokenizer") or {}
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or config.get("normalizer"):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    words = regex.compile(PRE_TOKEN)
    special = [regex.escape(t["content"]) for t in config.get("added_tokens", [])]
    if not special:
        return words.findall
    # special strings are set apart before anything else is split
    apart = regex.compile("(" + "|".join(sorted(special, key=len, reverse=True)) + ")")

    def pre_tokens(text: str) -> list[str]:
        parts = apart.split(text)
        if len(parts) == 1:
            return words.findall(text)
        return [t for i, part in enumerate(parts) for t in ([part] if i % 2 else words.findall(part))]

    return pre_tokens


def _count(tokenizer: str):
    """Per batch of ids and texts: the ids, and bytes and tokens of each text."""
    def run(batches):
        # Spark runs a task per core already; more threads only take memory
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        split, encoder = splitter(tokenizer), Tokenizer.from_str(tokenizer)
        pieces, held = {}, 0
        for batch in batches:
            totals = []
            for text in batch.column("text"):
                words = split(text.as_py() or "")
                if held > REMEMBERED_BYTES:
                    pieces, held = {}, 0
                fresh = list(set(words).difference(pieces))
                for i in range(0, len(fresh), ENCODED_AT_ONCE):
                    part = fresh[i: i + ENCODED_AT_ONCE]
                    pieces.update(zip(part, map(len, encoder.encode_batch(part, add_special_tokens=False))))
                held += sum(map(len, fresh)) + ENTRY_BYTES * len(fresh)
                totals.append(sum(map(pieces.__getitem__, words)))
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, pa.array(totals, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text, one row per row of ``docs``.

    ``tokenizer_path`` names a ``tokenizers`` JSON file of the byte-level BPE
    kind, read on the driver.  No tokens are added; special strings inside a
    text count as the library takes them, as one token.  Null and empty texts
    have no tokens.  Ids may repeat or be null; other columns are not looked at.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    splitter(tokenizer)  # fails early on another kind
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    counts = StructType([texts.schema["id"], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return texts.mapInArrow(_count(tokenizer), counts).withColumnRenamed("id", id_col)
