"""Rebuild conversations from messages that quote each other.

Lines that begin with ``>`` quote an earlier message, ``> >`` one before that,
and so on.  For every quote level a message gives two kinds of keys: a hash of
all that was quoted at this level or deeper, which is the quoted message whole,
and a hash of each paragraph quoted at just this level, for partial quotes.  A
message is a reply to the original found at the lowest level, by the whole text
if possible and else by the longest paragraph.  Where several messages say the
same, the earliest counts as the original, so common phrases link once.

Ids grow with time: a message replies to a smaller id, and in a conversation
ordered by id every reply follows what it answers.  Messages without a known
original, null texts among them, begin a conversation of their own.  Rows of
one id are one message: it quotes what any of them quotes and keeps the greatest
text.

Texts are parsed once.  Only hashes are joined; of the texts, only what each
author wrote is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlake.llm.common import map_batches
from seqlake.llm.wordhash import hash_words, text_hashes
from seqlake.session import stage_dir
from seqlake.sources.sinks import materialize, write_parquet

_MARKS = re.compile(r"(?:[ \t]*>)+")
_INTRODUCTION = re.compile(r"^[^\n>]{0,200}:[ \t]*$")


def quote_levels(text: str) -> list[tuple[int, str]]:
    """(quote level, content) of each line; lines that only introduce a quote are left out."""
    lines = []
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        while level and lines and not lines[-1][1].strip() and lines[-1][0] < level:
            lines.pop()
        if lines and level > lines[-1][0] and _INTRODUCTION.match(lines[-1][1]) and "wrote" in lines[-1][1]:
            lines.pop()
        lines.append((level, line[marks.end():] if marks else line))
    return lines


def own_text(lines: list[tuple[int, str]]) -> str:
    return "\n".join(content for level, content in lines if not level).strip()


def passages(lines: list[tuple[int, str]], level: int) -> Iterator[tuple[bool, str]]:
    """What stands at ``level``: (True, the whole message as its author sent it), then (False, each paragraph)."""
    yield True, "\n".join(f"{'>' * (at - level)} {content}" for at, content in lines if at >= level)
    held: list[str] = []
    for at, content in [*lines, (-1, "")]:
        if at == level and content.strip():
            held.append(content)
        elif held:
            yield False, "\n".join(held)
            held = []


_PASSAGES = "array<struct<level: int, whole: boolean, key: long, size: long>>"


def _parse(messages: DataFrame) -> DataFrame:
    """Each message's own text and all its passages: quote level (0: its own), whole or paragraph, hash and length."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        own, ends, rows, texts = [], [0], [], []
        for text in batch.column(1).to_pylist():
            lines = quote_levels(text or "")
            own.append(own_text(lines))
            for level in range(max(at for at, _ in lines) + 1):
                for whole, passage in passages(lines, level):
                    rows.append((level, whole, len(passage)))
                    texts.append(passage.encode("utf-8", "surrogatepass"))
            ends.append(len(rows))
        keys, wordless = [], []
        for _, h, at in hash_words(texts):
            keys.append(text_hashes(h, at).view(np.int64))
            wordless.append(np.diff(at) == 0)
        level, whole, size = zip(*rows)
        found = pa.StructArray.from_arrays(
            [pa.array(level, pa.int32()), pa.array(whole), pa.array(np.concatenate(keys), mask=np.concatenate(wordless)),
             pa.array(size, pa.int64())], names=["level", "whole", "key", "size"])
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(own, pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)],
            names=["message_id", "text", "passages"])

    return map_batches(messages, work, f"message_id long, text string, passages {_PASSAGES}")


def find_parents(parsed: DataFrame) -> DataFrame:
    """(message_id, parent_id) of every parsed message that quotes a known earlier one."""
    keys = parsed.select("message_id", F.inline("passages")).filter("key is not null")
    originals = keys.filter("level = 0").groupBy("key", "whole").agg(F.min("message_id").alias("parent_id"))
    found = keys.filter("level > 0").join(originals, ["key", "whole"]).filter("parent_id < message_id")
    best = F.max(F.struct(-F.col("level"), "whole", "size", -F.col("parent_id"), "parent_id"))
    return found.groupBy("message_id").agg(best.alias("best")).select("message_id", "best.parent_id")


def _rooted(replies: DataFrame) -> DataFrame:
    """(message_id, parent_id, conversation_id, depth) of replies.

    Each round doubles the steps taken up, and only for replies that have not
    yet reached the message that began their conversation.
    """
    replies = materialize(replies)
    answers = replies.select(F.col("message_id").alias("at"))
    climbing = materialize(replies.join(answers, F.col("parent_id") == F.col("at"), "left").select(
        "message_id", "parent_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth"), F.col("at").isNotNull().alias("more")))
    arrived = climbing.filter("not more")
    while not (climbing := climbing.filter("more")).isEmpty():
        above = arrived.unionByName(climbing).select(
            F.col("message_id").alias("at"), F.col("top").alias("next"), F.col("depth").alias("steps"), F.col("more").alias("further"))
        climbing = materialize(climbing.join(above, F.col("top") == F.col("at")).select(
            "message_id", "parent_id", F.col("next").alias("top"), (F.col("depth") + F.col("steps")).alias("depth"),
            F.col("further").alias("more")))
        arrived = arrived.unionByName(climbing.filter("not more"))
    return arrived.select("message_id", "parent_id", F.col("top").alias("conversation_id"), "depth")


def link_quotes(messages: DataFrame) -> DataFrame:
    """Each message without its quotes, with its conversation, parent and depth.

    ``messages`` has message_id and text.  Ordered by conversation_id and
    message_id, the result reads as conversations.
    """
    spark = messages.sparkSession
    parsed = write_parquet(_parse(messages.select(F.col("message_id").cast("long").alias("message_id"), "text")),
                           stage_dir(spark, "quotations"))
    texts = parsed.groupBy("message_id").agg(F.max("text").alias("text"))
    return texts.join(_rooted(find_parents(parsed)), "message_id", "left").select(
        F.coalesce("conversation_id", "message_id").alias("conversation_id"), "message_id", "parent_id",
        F.coalesce("depth", F.lit(0)).alias("depth"), "text")
