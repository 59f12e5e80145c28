"""Token counts of whole texts, however long, as a tokenizer file gives them.

Texts up to one chunk are encoded whole.  A longer text is cut into overlapping
chunks that are encoded apart, in any task.  Where two neighbours overlap, both
report the offsets at which the tokenizer began a new word.  The left chunk's
word starts are right once it is in step itself, except near its end; where the
right chunk starts a word at the same offset, it reads on exactly as the whole
text would.  Counts are spliced there.  Texts with a seam that shares no such
offset are encoded again with a wider overlap, up to the whole text.

Null and empty texts have no tokens.  Repeated rows each get their own count.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.llm.common import map_batches, read_table
from seqlake.session import ship_package
from seqlake.sources.sinks import materialize

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 512
WIDEN = 8
TOKEN_LIMIT = 1024
# Counts of single words remembered by a worker.
REMEMBERED_WORDS = 1_000_000

_WORD_START = re.compile(r" (?=\S)")
_encoders: dict[int, "Encoder"] = {}


class Encoder:
    """A tokenizer in a worker, with a memory of the words it has counted."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        spec = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        added = [t["content"] for t in spec.get("added_tokens") or []]
        before = spec.get("pre_tokenizer") or {}
        # Splitting by the byte-level rule starts a new word at every space before
        # a visible character, so such texts may be counted word by word.
        self.by_word = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                        and not before.get("add_prefix_space") and not spec.get("normalizer")
                        and not any(" " in t for t in added))
        # Word starts this close to a chunk's end may depend on what follows.
        self.guard = 8 + max(map(len, added), default=0)
        self.known: dict[str, int] = {}

    def _lengths(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return self._lengths(texts)
        out = []
        for text in texts:
            first, *words = _WORD_START.split(text)
            if new := list(set(words).difference(self.known)):
                if len(self.known) + len(new) > REMEMBERED_WORDS:
                    self.known, new = {}, list(set(words))
                self.known.update(zip(new, self._lengths([f" {w}" for w in new])))
            out.append(sum(map(self.known.__getitem__, words)) + (self._lengths([first])[0] if first else 0))
        return out

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Offsets at which words start, the number of tokens before each, and of all tokens."""
        e = self.tokenizer.encode(text, add_special_tokens=False)
        ids = np.array([-1 if w is None else w for w in e.word_ids])
        begins = np.flatnonzero(np.diff(ids, prepend=-2) != 0)
        return np.array([o[0] for o in e.offsets])[begins], begins, len(e)


def _encoder(definition: Broadcast) -> Encoder:
    key = hash(definition.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition.value)
    return _encoders[key]


def _short_counts(docs: DataFrame, definition: Broadcast) -> DataFrame:
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column(2).to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(_encoder(definition).count(texts), pa.int64())],
            names=["doc_id", "n_bytes", "n_tokens"])

    return map_batches(docs.select("doc_id", "n_bytes", "text"), work, "doc_id long, n_bytes long, n_tokens long")


def _cut(batches: Iterator[pd.DataFrame], chunk: int, overlap: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for key, text in zip(batch["key"], batch["text"]):
            starts = range(0, max(1, len(text) - overlap), chunk - overlap)
            for k in range(0, len(starts), 64):
                part = starts[k:k + 64]
                yield pd.DataFrame({"key": key, "start": part, "last": [s + chunk >= len(text) for s in part],
                                    "text": [text[s:s + chunk] for s in part]})


def _encode_chunks(batches: Iterator[pd.DataFrame], definition: Broadcast, overlap: int) -> Iterator[pd.DataFrame]:
    encoder = _encoder(definition)
    for batch in batches:
        rows = []
        for c in batch.itertuples():
            at, before, total = encoder.words(c.text)
            head = at < overlap
            tail = (at >= len(c.text) - overlap) & (at < len(c.text) - encoder.guard)
            rows.append((c.key, c.start, c.last, total, at[head] + c.start, before[head],
                         at[tail] + c.start, before[tail]))
        yield pd.DataFrame(rows, columns=["key", "start", "last", "n", "head", "head_n", "tail", "tail_n"])


def splice(chunks: pd.DataFrame) -> int | None:
    """Tokens of the text whose encoded chunks these are; None if a seam shares no word start."""
    chunks = chunks.drop_duplicates("start").sort_values("start")
    total, begun, left = 0, 0, None
    for c in chunks.itertuples():
        if left is not None:
            common, i, j = np.intersect1d(left.tail, c.head, return_indices=True)
            if not len(common):
                return None
            total += int(left.tail_n[i[-1]]) - begun
            begun = int(c.head_n[j[-1]])
        left = c
    return total + left.n - begun


def _long_counts(texts: DataFrame, definition: Broadcast, chunk: int, overlap: int) -> DataFrame:
    """(key, n_tokens) of long texts, n_tokens null where a seam did not align."""
    chunks = texts.mapInPandas(lambda b: _cut(b, chunk, overlap), "key string, start long, last boolean, text string")
    encoded = chunks.repartition("key", "start").mapInPandas(
        lambda b: _encode_chunks(b, definition, overlap),
        "key string, start long, last boolean, n long, head array<long>, head_n array<long>, "
        "tail array<long>, tail_n array<long>")
    return encoded.groupBy("key").applyInPandas(
        lambda g: pd.DataFrame({"key": [g["key"].iloc[0]], "n_tokens": pd.array([splice(g)], "Int64")}),
        "key string, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT, chunk: int = CHUNK_CHARS,
                 overlap: int = OVERLAP_CHARS) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every document."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    is_long = F.coalesce(F.char_length("text"), F.lit(0)) > chunk
    counts = _short_counts(docs.filter(~is_long), definition)
    long_docs = docs.filter(is_long).withColumn("key", F.sha2("text", 256))
    texts = long_docs.select("key", "text").dropDuplicates(["key"])
    waiting, found = texts, None
    while True:
        done = materialize(_long_counts(waiting, definition, chunk, overlap))
        right = done.filter("n_tokens is not null")
        found = right if found is None else found.unionByName(right)
        failed = done.filter("n_tokens is null").select("key")
        if failed.isEmpty():
            break
        overlap *= WIDEN
        chunk = max(chunk, 4 * overlap)
        waiting = texts.join(failed, "key", "left_semi")
    counts = counts.unionByName(long_docs.join(found, "key").select("doc_id", "n_bytes", "n_tokens"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE token counts of the documents of ``folder``.

    The tokenizer file is taken from ``tokenizer_dir`` or the folder that the
    environment variable TOKENIZER_DIR names.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), file)
