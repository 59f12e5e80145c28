"""Where low-quality ends and tails of one base begin, vectorised with NumPy per Arrow batch."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from seqlake.functions.sequence import PHRED_OFFSET


def _characters(texts: list[str], width: int) -> np.ndarray:
    """One row per text, aligned at its end."""
    return np.frombuffer("".join(t.rjust(width) for t in texts).encode("ascii", "replace"), np.uint8).reshape(-1, width)


def quality_keep_lengths(seqs, quals, cutoff: int = 20, two_colour: bool = False) -> np.ndarray:
    """How many bases of each read a 3' quality trim leaves.

    Scanning from the 3' end, a sum accumulates (cutoff - q); the scan stops when
    it turns negative.  The read is cut where the sum is largest (leftmost on
    ties), and nowhere if it never rises above 0.  With ``two_colour`` every G
    counts as quality cutoff - 1, so trailing dark-cycle G runs are removed
    whatever their reported quality.
    """
    lengths = np.array([len(q) for q in quals], dtype=np.int64)
    width = int(lengths.max(initial=0))
    if not width:
        return lengths
    steps = cutoff + PHRED_OFFSET - _characters(quals, width).astype(np.int32)
    if two_colour:
        steps[_characters([s[:len(q)].ljust(len(q)) for s, q in zip(seqs, quals)], width) == ord("G")] = 1
    sums = np.cumsum(steps[:, ::-1], axis=1)
    stopped = np.logical_or.accumulate(sums < 0, axis=1) | (np.arange(width) >= lengths[:, None])
    heights = np.where(stopped, 0, sums)[:, ::-1]
    return np.where(heights.max(axis=1) > 0, heights.argmax(axis=1) - (width - lengths), lengths)


def quality_keep_udf(cutoff: int = 20, two_colour: bool = False):
    """pandas UDF of a read's bases and qualities returning how many bases to keep; null without qualities."""

    @pandas_udf(T.IntegerType())
    def _keep(seq: pd.Series, qual: pd.Series) -> pd.Series:
        kept = quality_keep_lengths(seq.fillna("").tolist(), qual.fillna("").tolist(), cutoff, two_colour)
        return pd.Series(kept, dtype="Int32").mask(qual.isna())

    return _keep


def tail_lengths(seqs, base: str = "A", max_error: float = 0.2, min_len: int = 3) -> np.ndarray:
    """How many bases the poly-``base`` tail at each read's end has; the rule is that of poly_a_tail_cut_sql."""
    lengths = np.array([len(s) for s in seqs], dtype=np.int64)
    width = int(lengths.max(initial=0))
    if not width:
        return lengths
    other = _characters(seqs, width)[:, ::-1] != ord(base)
    others, tail = np.cumsum(other, axis=1, dtype=np.int32), np.arange(1, width + 1, dtype=np.int32)
    allowed = (others <= np.floor(max_error * tail + 1e-9)) & (tail <= lengths[:, None])
    scores = np.where(allowed, tail - 3 * others, 0)
    found = np.where(scores.max(axis=1) > 0, scores.argmax(axis=1) + 1, 0)
    return np.where(found >= min_len, found, 0)


def tail_udf(base: str, at_start: bool = False):
    """pandas UDF returning the length of a read's poly-``base`` tail, or of such a head; null for no read."""

    @pandas_udf(T.IntegerType())
    def _tail(seq: pd.Series) -> pd.Series:
        reads = seq.fillna("")
        found = tail_lengths((reads.str[::-1] if at_start else reads).tolist(), base)
        return pd.Series(found, dtype="Int32").mask(seq.isna())

    return _tail
