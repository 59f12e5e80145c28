"""Toxic spans and document scores from a linear-chain conditional random field.

Documents are labelled, words are not, so words are labelled first: a word of a
toxic document counts as toxic when it, or its beginning, is found in toxic
documents far more often than in clean ones.  The field learns from these
labelled words, with a word's own form and its beginnings as features, so new
inflections of a known stem are recognised.  Forward-backward marginals give
each word's probability; a document's score is the logistic regression of its
label on the most probable and the expected number of toxic words.

Learning reads at most ``TRAINING_DOCUMENTS`` labelled documents, chosen by a
hash of their id; of these, the field learns from all toxic ones and as many
clean ones.  Scoring reads every text whole.  Null and empty texts hold no
toxic word and get the score of a text without one.  Without labels of both
kinds every score is the share of toxic labels, or 0.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.llm.common import filter_rows, map_batches, read_table
from seqlake.llm.wordhash import ASCII_PUNCTUATION, hash_words, shingle_hashes, spaced_words, split_words, word_spans
from seqlake.session import ship_package

TRAINING_DOCUMENTS = 3000
TOXIC_SCORE = 0.7
SPAN_PROBABILITY = 0.5
# Words less likely than this count as clean in a document's score.
LIKELY = 0.25
# In UTF-8 bytes.
PREFIXES = (3, 4, 5, 6)
EPOCHS = 10
STEP = 0.8
REMEMBERED_WORDS = 400_000

RESULT = "doc_id long, score double, predicted int, spans array<struct<start: int, end: int>>"


def word_features(word: str) -> list[str]:
    return [word, *(f"{word[:k]}-" for k in PREFIXES if len(word) >= k)]


def marginals(emission: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """P(toxic) of each word of many texts laid end to end.

    ``emission`` is the log odds of the toxic state, ``moves`` the log weights
    of passing from state to state.  Texts of like length advance together, so
    the work is that of the words themselves.
    """
    out = np.zeros(len(emission))
    begins = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    stay0, to1, to0, stay1 = np.exp(moves).ravel()
    for k in range(0, len(order), 512):
        part = order[k:k + 512]
        n, at = lengths[part], begins[part]
        size = int(n[0])
        alive = np.searchsorted(-n, -np.arange(size), side="left")
        ratio = np.exp(np.clip(emission, -30, 30))
        ahead = np.zeros((size, len(part)))
        r = ratio[at]
        ahead[0] = r
        for t in range(1, size):
            m = alive[t]
            r = ratio[at[:m] + t] * (to1 + r[:m] * stay1) / (stay0 + r[:m] * to0)
            ahead[t, :m] = r
        back = np.ones(len(part))
        for t in range(size - 1, -1, -1):
            m = alive[t]
            if t < size - 1 and (k1 := alive[t + 1]):
                nxt = ratio[at[:k1] + t + 1] * back[:k1]
                back[:k1] = (to0 + nxt * stay1) / (stay0 + nxt * to1)
            odds = ahead[t, :m] * back[:m]
            out[at[:m] + t] = odds / (1 + odds)
    return out


@dataclass
class ToxicityModel:
    """Feature weights, transition weights and the document regression."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray
    regression: np.ndarray
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def emission(self, words: list[str]) -> np.ndarray:
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, new = {}, set(words)
        weights = self.weights
        for w in new:
            self.known[w] = self.bias + sum(weights.get(f, 0.0) for f in word_features(w))
        return np.fromiter(map(self.known.__getitem__, words), np.float64, len(words))

    def tag(self, texts: list[str | None]) -> list[np.ndarray]:
        """P(toxic) of each word of each text; 0 throughout texts that cannot hold a LIKELY word."""
        words = [split_words(spaced_words(t)) for t in texts]
        lengths = np.array([len(w) for w in words], np.int64)
        out, emission = [np.zeros(n) for n in lengths], [self.emission(w) for w in words]
        # Neighbours can raise a word's log odds by no more than this.
        m = self.moves
        most = max(m[0, 1] - m[0, 0], m[1, 1] - m[1, 0]) + max(m[1, 0] - m[0, 0], m[1, 1] - m[0, 1])
        open_ = [i for i, e in enumerate(emission) if e.max(initial=-99.0) + most >= math.log(LIKELY / (1 - LIKELY))]
        if open_:
            p = marginals(np.concatenate([emission[i] for i in open_]), lengths[open_], m)
            for i, part in zip(open_, np.split(p, np.cumsum(lengths[open_])[:-1])):
                out[i] = part
        return out

    def score(self, probabilities: np.ndarray) -> float:
        return float(1 / (1 + math.exp(-float(document_features(probabilities) @ self.regression))))

    def scores(self, texts: list[str | None]) -> list[float]:
        return [self.score(p) for p in self.tag(texts)]


def document_features(p: np.ndarray) -> np.ndarray:
    likely = p[p >= LIKELY]
    return np.array([1.0, likely.max(initial=0.0), math.log1p(likely.sum())])


def toxic_features(texts: list[list[str]], labels: np.ndarray) -> set[str]:
    """Features that stand in toxic documents more often than chance allows among all features tried."""
    toxic, clean = Counter(), Counter()
    for words, label in zip(texts, labels):
        if label:
            toxic.update({f for w in words for f in word_features(w)})
    for words, label in zip(texts, labels):
        if not label:
            clean.update({f for w in words for f in word_features(w) if f in toxic})
    share, found = float(labels.mean()), set()
    least = 2 * math.log(2 * len(toxic) + 2)
    for f, n in toxic.items():
        c = clean[f]
        if n >= 9 * c:
            # Log-likelihood ratio of the feature's toxic share against that of all documents.
            ratio = n * math.log(n / ((n + c) * share)) + (c * math.log(c / ((n + c) * (1 - share))) if c else 0.0)
            if 2 * ratio > least:
                found.add(f)
    return found


def without_copies(texts: list[str]) -> list[int]:
    """Indexes of ``texts`` without near copies of earlier ones, whose words would count as often as they are copied."""
    seen, kept = set(), []
    for first, h, at in hash_words([t.encode("utf-8", "surrogatepass") for t in texts], ASCII_PUNCTUATION):
        for i in range(len(at) - 1):
            runs = shingle_hashes(h[at[i]:at[i + 1]], 5)
            least = {(k, int((runs * np.uint64(k)).min())) for k in (3, 5, 7, 11)} if len(runs) else set()
            if not least & seen:
                kept.append(first + i)
            seen |= least
    return kept


def fit_toxicity(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Learn from labelled documents; 1 is toxic."""
    own = without_copies(texts)
    texts, y = [texts[i] for i in own], np.array(labels, np.int64)[own]
    words = [split_words(spaced_words(t)) for t in texts]
    share = float(y.mean()) if len(y) else 0.0
    if not 0 < y.sum() < len(y):
        odds = math.log(max(share, 1e-9) / max(1 - share, 1e-9))
        return ToxicityModel({}, -30.0, np.zeros((2, 2)), np.array([odds, 0.0, 0.0]))
    signs = toxic_features(words, y)
    # All toxic texts, and as many clean ones, teach the field.
    clean = np.flatnonzero(y == 0)[: int(y.sum())]
    chosen = [*np.flatnonzero(y == 1), *clean]
    names: dict[str, int] = {}
    forms: dict[str, int] = {}
    for w in {w for i in chosen for w in words[i]}:
        forms[w] = len(forms)
    features = np.full((len(forms), len(PREFIXES) + 1), -1, np.int32)
    sign = np.zeros(len(forms), bool)
    for w, k in forms.items():
        fs = word_features(w)
        features[k, :len(fs)] = [names.setdefault(f, len(names)) for f in fs]
        sign[k] = any(f in signs for f in fs)
    lengths = np.array([len(words[i]) for i in chosen])
    form = np.fromiter((forms[w] for i in chosen for w in words[i]), np.int32, int(lengths.sum()))
    truth = (sign[form] & np.repeat(y[chosen] == 1, lengths)).astype(float)
    slots = np.where(features < 0, len(names), features)
    # The last weight belongs to missing features and stays at zero.
    w, squares = np.zeros(len(names) + 1), np.full(len(names) + 1, 1e-2)
    bias = math.log((truth.sum() + 1) / (len(truth) - truth.sum() + 1))
    state = truth.astype(int)
    inner = np.ones(max(0, len(state) - 1), bool)
    inner[np.cumsum(lengths)[:-1][np.cumsum(lengths)[:-1] < len(state)] - 1] = False
    pairs = np.bincount((2 * state[:-1] + state[1:])[inner], minlength=4).reshape(2, 2) + 1.0
    moves = np.log(pairs / pairs.sum(1, keepdims=True))
    # Transition weights carry the association of neighbours beyond each word's own odds.
    total = pairs.sum(0) / pairs.sum()
    moves = moves - np.log(total)
    for _ in range(EPOCHS):
        p = marginals(bias + w[slots].sum(1)[form], lengths, moves)
        each = np.bincount(form, truth - p, minlength=len(forms))
        gradient = np.bincount(slots.ravel(), np.repeat(each, slots.shape[1]), minlength=len(names) + 1)
        gradient[-1] = 0
        gradient -= 1e-3 * w
        squares += gradient ** 2
        w += STEP * gradient / np.sqrt(squares)
    model = ToxicityModel({f: float(w[k]) for f, k in names.items() if abs(w[k]) > 1e-3}, bias, moves, np.zeros(3))
    x = np.array([document_features(p) for p in model.tag(texts)])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ model.regression))
        ridge = np.diag([1e-6, 1e-2, 1e-2])
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge,
                               x.T @ (y - p) - ridge @ model.regression)
        model.regression = model.regression + step
    model.known = {}
    return model


def is_held_out() -> Column:
    """Documents that never teach: those whose crc32 of the id, as text, leaves 1 when divided by 3."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on up to ``most`` labelled documents that are not held out."""
    marked = labels.filter("toxic is not null").select("doc_id", "toxic").filter(~is_held_out())
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    ship_package(docs.sparkSession)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if not held:
            return
        rows = pd.concat(held).sort_values(["doc_id", "text"])
        model = fit_toxicity(rows["text"].tolist(), rows["toxic"].tolist())
        yield pd.DataFrame({"model": [pickle.dumps(model)]})

    # The sample is bounded, so one task can learn from it and spare the driver.
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    learnt = rows.repartition(1).mapInPandas(fit, "model binary").collect() if not chosen.isEmpty() else []
    return pickle.loads(learnt[0].model) if learnt else fit_toxicity([], [])


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = TOXIC_SCORE) -> DataFrame:
    """doc_id, score, predicted (score at least ``threshold``) and the toxic character ranges."""
    model = docs.sparkSession.sparkContext.broadcast(learn_toxicity(docs, labels))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1).to_pylist()
        tagged = model.value.tag(texts)
        scores = [model.value.score(p) for p in tagged]
        hits = [p >= SPAN_PROBABILITY for p in tagged]
        spans = [word_spans(t, hit) if hit.any() else [] for t, hit in zip(texts, hits)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(scores, pa.float64()),
             pa.array([int(s >= threshold) for s in scores], pa.int32()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
            names=["doc_id", "score", "predicted", "spans"])

    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), work, RESULT)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = TOXIC_SCORE) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(learn_toxicity(docs, labels))
    return filter_rows(docs, "text", lambda texts: [s < threshold for s in model.value.scores(texts)])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of ``folder``, learnt from its labels."""
    scored = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted", "spans")
