"""Approximate 3' adapter location, vectorised with NumPy per Arrow batch."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def adapter_cut_positions(seqs, adapter: str, max_error_rate: float = 0.1,
                          min_overlap: int = 3) -> np.ndarray:
    """0-based start of the best acceptable adapter match in each read.

    A match without gaps at offset p aligns the adapter prefix of length
    l = min(len(adapter), len(read) - p) to the read without gaps; it is
    acceptable when l >= min_overlap and it has at most
    floor(max_error_rate * l) mismatches; the leftmost one counts.  Unless that
    holds the whole adapter, the read is searched again with missing and added
    bases counted as errors, and the match with more adapter bases, less two for
    each error, wins.  Reads without any match get their length (nothing cut).
    """
    seqs = ["" if s is None else s for s in seqs]
    n = len(seqs)
    lengths = np.fromiter((len(s) for s in seqs), dtype=np.int64, count=n)
    if n == 0:
        return lengths
    width = int(lengths.max()) if n else 0
    a = np.frombuffer(adapter.encode("ascii"), dtype=np.uint8)
    la = len(a)
    mat = np.zeros((n, width + la), dtype=np.uint8)
    for i, s in enumerate(seqs):
        if s:
            mat[i, :len(s)] = np.frombuffer(s.encode("ascii", "replace"), dtype=np.uint8)
    allowed = np.floor(max_error_rate * np.arange(la + 1) + 1e-9).astype(np.int64)
    # Places behind a read's end differ from every base, so that they are taken off again.
    overlap = np.minimum(la, lengths[:, None] - np.arange(width))
    errors = sum((mat[:, k:k + width] != a[k]).astype(np.int16) for k in range(la)) - (la - overlap)
    fits = (overlap >= min_overlap) & (errors <= allowed[np.maximum(overlap, 0)])
    found = fits.any(axis=1)
    first = np.where(found, fits.argmax(axis=1), 0) if width else np.zeros(n, dtype=np.int64)
    cut = np.where(found, first, lengths)
    score = np.full(n, np.iinfo(np.int64).min)
    score[found] = (overlap - 2 * errors)[found, first[found]]
    rest = np.nonzero((found & (lengths - cut < la)) | (~found & _may_hold(mat, lengths, a, allowed, min_overlap)))[0]
    starts, scores = _gapped_starts(mat[rest], lengths[rest], a, allowed, min_overlap)
    better = scores > score[rest]
    cut[rest[better]] = starts[better]
    return cut


def _may_hold(reads: np.ndarray, lengths: np.ndarray, adapter: np.ndarray, allowed: np.ndarray,
              min_overlap: int) -> np.ndarray:
    """Which reads can hold the adapter with errors; few others pass.

    A match with e errors leaves one of any e + 1 pieces of the adapter whole, at most e places from where it would
    be without them.  Only a match of the whole adapter may be anywhere; others end with the read.
    """
    n, la = len(reads), len(adapter)
    width = reads.shape[1] - la
    held = np.zeros(n, dtype=bool)

    def pieces(length: int):
        cuts = np.linspace(0, length, allowed[length] + 2).astype(int)
        return zip(cuts, cuts[1:])

    for first, end in pieces(la):
        same = np.ones((n, width), dtype=bool)
        for k in range(first, end):
            same &= reads[:, k - first:k - first + width] == adapter[k]
        held |= same.any(axis=1)
    reach = la + int(allowed.max(initial=0))
    tail = np.take_along_axis(reads, np.maximum(lengths[:, None] - reach + np.arange(reach), 0), axis=1).T
    same = {base: tail == base for base in np.unique(adapter)}
    for length in range(min_overlap, la):
        errors = int(allowed[length])
        for first, end in pieces(length) if errors else ():
            for at in range(reach - length + first - errors, reach - length + first + errors + 1):
                if at >= 0 and at + end - first <= reach:
                    held |= np.logical_and.reduce([same[adapter[k]][at + k - first] for k in range(first, end)])
    return held & (lengths >= min_overlap)


def _gapped_starts(reads: np.ndarray, lengths: np.ndarray, adapter: np.ndarray, allowed: np.ndarray,
                   min_overlap: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the adapter starts in each read if bases may be missing or added, and the score of that match.

    Reads that it is not in give their length and a score below all others.

    Edit distances of all adapter prefixes grow base by base over all reads at
    once, together with the place where each best alignment began.  The whole
    adapter may end anywhere, a part of it only at the read's end.
    """
    n, la = len(reads), len(adapter)
    out = lengths.copy()
    cost = np.repeat(np.arange(la + 1, dtype=np.int16)[:, None], n, axis=1)
    start = np.zeros((la + 1, n), dtype=np.int32)
    least = np.full(n, la + 1, dtype=np.int16)
    score = np.full(n, np.iinfo(np.int64).min)
    for j in range(1, int(lengths.max(initial=0)) + 1):
        base = reads[:, j - 1]
        before, begun = cost.copy(), start.copy()
        cost[0], start[0] = 0, j
        for i in range(1, la + 1):
            best, at = before[i - 1] + (base != adapter[i - 1]), begun[i - 1]
            for other, place in ((before[i] + 1, begun[i]), (cost[i - 1] + 1, start[i - 1])):
                better = other < best
                best, at = np.where(better, other, best), np.where(better, place, at)
            cost[i], start[i] = best, at
        hit = (j <= lengths) & (cost[la] <= allowed[la]) & (cost[la] < least)
        out[hit], least[hit] = start[la][hit], cost[la][hit]
        score[hit] = la - 2 * cost[la][hit].astype(np.int64)
        ends = np.nonzero((j == lengths) & (least > la))[0]
        for i in range(la - 1, min_overlap - 1, -1) if len(ends) else ():
            ok = ends[(cost[i][ends] <= allowed[i]) & (out[ends] == lengths[ends])]
            out[ok], score[ok] = start[i][ok], i - 2 * cost[i][ok].astype(np.int64)
    return out, score


def adapter_cut_udf(adapter: str, max_error_rate: float = 0.1, min_overlap: int = 3):
    """pandas UDF returning the 1-based keep length (cut position) per read."""

    @pandas_udf(T.IntegerType())
    def _cut(seq: pd.Series) -> pd.Series:
        return pd.Series(adapter_cut_positions(seq.tolist(), adapter, max_error_rate,
                                               min_overlap).astype(np.int32))

    return _cut
