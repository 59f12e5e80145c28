"""Sketch-based queries stay within their stated error bounds of the exact answers.

Exact answers come from DuckDB over the same tables.
"""

from __future__ import annotations

import os

import pytest
from seqlake.plans import reads

from .conftest import duck_for

EXACT_DISTINCT_SQL = """
SELECT sample_id, mate, count(*) AS reads, count(DISTINCT seq) AS exact
FROM (SELECT sample_id, 1 AS mate, seq1 AS seq FROM read_pairs WHERE seq1 IS NOT NULL
      UNION ALL
      SELECT sample_id, 2 AS mate, seq2 AS seq FROM read_pairs WHERE seq2 IS NOT NULL)
GROUP BY 1, 2
"""

QUALITY_HISTOGRAM_SQL = """
WITH m AS (
  SELECT sample_id, 1 AS mate, qual1 AS qual FROM read_pairs WHERE seq1 IS NOT NULL AND qual1 IS NOT NULL
  UNION ALL
  SELECT sample_id, 2 AS mate, qual2 AS qual FROM read_pairs WHERE seq2 IS NOT NULL AND qual2 IS NOT NULL),
q AS (
  SELECT sample_id, mate, generate_subscripts(string_split(qual, ''), 1) AS position,
         unnest(string_split(qual, '')) AS c
  FROM m WHERE length(qual) > 0)
SELECT sample_id, mate, position, ascii(c) - 33 AS q, count(*) AS n
FROM q GROUP BY 1, 2, 3, 4
"""


@pytest.fixture(scope="module")
def folder(sf_dir):
    return sf_dir


def _share_within(pairs, rel):
    ok = sum(1 for est, exact in pairs if abs(est - exact) <= rel * exact)
    return ok / max(len(pairs), 1)


def test_distinct_sequences_within_bound(spark, folder):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck_for(folder).execute(EXACT_DISTINCT_SQL).fetchall()}
    got = {(r["sample_id"], r["mate"]): r for r in reads.approx_distinct_sequences(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(got[k]["reads"] == exact[k][0] for k in exact)
    assert _share_within([(got[k]["distinct"], exact[k][1]) for k in exact], 0.05) >= 0.95
    assert all(abs(got[k]["complexity"] - got[k]["distinct"] / got[k]["reads"]) < 1e-12 for k in exact)


def test_quality_quartiles_rank_bound(spark, folder):
    hist = {}
    for sample, mate, position, q, n in duck_for(folder).execute(QUALITY_HISTOGRAM_SQL).fetchall():
        hist.setdefault((sample, mate, position), []).append((q, n))
    got = {(r["sample_id"], r["mate"], r["position"]): r
           for r in reads.approx_quality_quantiles(spark, folder).collect()}
    assert got.keys() == hist.keys()
    for key, counts in hist.items():
        counts.sort()
        total = sum(n for _, n in counts)
        row = got[key]
        assert row["reads"] == total
        for p, col in ((0.25, "q25"), (0.5, "median_q"), (0.75, "q75")):
            below = sum(n for q, n in counts if q < row[col])
            at = sum(n for q, n in counts if q == row[col])
            assert at > 0
            # The value holds ranks below + 1 .. below + at; one of them must lie within
            # 1% of the read count of the exact rank (one rank of slack for its rounding).
            target = p * total
            assert below + 1 <= target + 0.01 * total + 1, (key, col)
            assert below + at >= target - 0.01 * total, (key, col)
