"""Licence detection by template markup.

A licence template marks wording that may be missing or replaced.  It is
compiled into an automaton over words: mandatory words advance one state,
optional regions can be skipped, and replaceable regions pass a bounded number
of any words.  A text carries the licence where the automaton accepts, that is
where all mandatory wording stands exactly, whatever its case, punctuation and
line breaks.  Short phrases such as "MIT License" are counted as well.

Null and wordless texts give no labels and a score of 0.
"""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seqlake.llm.common import map_batches, read_table
from seqlake.llm.license_templates import PHRASES, TEMPLATES
from seqlake.llm.wordhash import spaced_words, split_words

RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, matches array<struct<label: string, first_word: int, end_word: int>>")
# How sure a document is under a licence that a phrase names, and that a template proves.
PHRASE_SCORE, TEMPLATE_SCORE = 0.5, 1.0

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var)(?:;[^>]*?)?(?:;match=\"(\d+)\")?>>")


class WordAutomaton:
    """States with word transitions; ANY passes every word, and skips move on without one."""

    ANY = None

    def __init__(self, template: str):
        self.steps: list[str | None] = []
        self.skips: dict[int, set[int]] = {}
        self.anchor = ""
        run, opened, end = [], [], 0
        for m in [*_MARKUP.finditer(template), None]:
            words = split_words(spaced_words(template[end:m.start() if m else None]))
            self.steps += words
            if not opened:
                run += words
            self._keep_anchor(run)
            if m is None:
                break
            end, run = m.end(), []
            if m[1] == "beginOptional":
                opened.append(len(self.steps))
            elif m[1] == "endOptional":
                self.skips.setdefault(opened.pop(), set()).add(len(self.steps))
            else:
                first, n = len(self.steps), int(m[2])
                self.steps += [self.ANY] * n
                for k in range(n):
                    self.skips.setdefault(first + k, set()).add(first + n)
        self.start = self._reach({0})

    def _keep_anchor(self, run: list[str]) -> None:
        phrase = " ".join(["", *run, ""])
        if len(phrase) > len(self.anchor) and run:
            self.anchor = phrase

    def _reach(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.skips.get(todo.pop(), ()):
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)

    @cache
    def after(self, state: int) -> frozenset[int]:
        return self._reach({state + 1})

    def find(self, words: list[str]) -> list[tuple[int, int]]:
        """First and end word of each accepted place; of several with one end, the longest."""
        alive: dict[int, int] = {}
        found, last = [], len(self.steps)
        for i, word in enumerate(words):
            for s in self.start:
                alive.setdefault(s, i)
            moved: dict[int, int] = {}
            for s, begun in alive.items():
                if s < last and (self.steps[s] == word or self.steps[s] is self.ANY):
                    for t in self.after(s):
                        moved[t] = min(begun, moved.get(t, begun))
            if last in moved:
                found.append((moved.pop(last), i + 1))
            alive = moved
        return found


@cache
def _automata() -> dict[str, WordAutomaton]:
    return {label: WordAutomaton(text) for label, text in TEMPLATES.items()}


def phrase_places(text: str, phrase: str) -> list[int]:
    """Word numbers at which ``phrase`` starts in spaced ``text``."""
    found, at, word, end = [], text.find(f" {phrase} "), 0, 0
    while at >= 0:
        word += text.count(" ", end, at)
        found.append(word)
        end, at = at, text.find(f" {phrase} ", at + 1)
    return found


def scan_text(text: str | None) -> tuple:
    """The result columns after doc_id for one text."""
    normal = spaced_words(text)
    places = {label: found for phrase, label in PHRASES.items() if (found := phrase_places(normal, phrase))}
    words, matches = None, []
    for label, automaton in _automata().items():
        if automaton.anchor in normal:
            words = split_words(normal) if words is None else words
            matches += [{"label": label, "first_word": a, "end_word": b} for a, b in automaton.find(words)]
    starts = [p for found in places.values() for p in found]
    labels = {*places, *(m["label"] for m in matches)}
    return (normal.count(" ") - 1, len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(places)), ",".join(sorted(labels)),
            TEMPLATE_SCORE if matches else PHRASE_SCORE if starts else 0.0, matches)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: phrase counts, labels, a score and the places of template matches."""
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.struct(
        [("label", pa.string()), ("first_word", pa.int32()), ("end_word", pa.int32())]))]
    names = [c.split()[0] for c in RESULT.split(", ")[:9]]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = zip(*map(scan_text, batch.column(1).to_pylist()))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], names=names)

    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), work, RESULT)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in every document of ``folder``."""
    return scan_licenses(read_table(spark, folder, "documents"))
