"""Read landing, trimming and profiles on small made-up reads."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F
from seqlake.operators import reads as rd
from seqlake.plans.reads import land_pairs

SCHEMA = "sample_id string, read_id string, seq1 string, qual1 string, seq2 string, qual2 string"


def _quality_keep(seq, qual, cutoff=20, two_colour=False):
    s, best, keep = 0, 0, len(qual)
    for i in reversed(range(len(qual))):
        q = ord(qual[i]) - 33
        if two_colour and seq[i] == "G":
            q = cutoff - 1
        s += cutoff - q
        if s < 0:
            break
        if s > 0 and s >= best:
            best, keep = s, i
    return keep


def _made_up_reads(n=300, seed=3):
    # Invented reads: random bases, high qualities with low-quality 3' tails,
    # dark-cycle G runs and quality strings that begin with '@'.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        mates = []
        for _ in range(2):
            length = rnd.randrange(0, 60)
            seq = "".join(rnd.choice("ACGTN") for _ in range(length))
            qual = [chr(33 + rnd.choice([2, 12, 25, 37, 40])) for _ in range(length)]
            if length and rnd.random() < 0.3:
                qual[0] = "@"
            if length > 10 and rnd.random() < 0.3:
                seq = seq[:-8] + "G" * 8
                qual[-8:] = ["F"] * 8
            mates.append((seq, "".join(qual)))
        rows.append(("S1" if i % 2 else "S2", f"r{i}", mates[0][0], mates[0][1], mates[1][0], mates[1][1]))
    return rows


def test_quality_trim_matches_reference(spark):
    rows = _made_up_reads()
    df = spark.createDataFrame(rows, SCHEMA)
    for two_colour in (False, True):
        got = {r["read_id"]: r for r in rd.trim_quality(df, 20, two_colour).collect()}
        for _, rid, s1, q1, s2, q2 in rows:
            k1 = _quality_keep(s1, q1, 20, two_colour)
            k2 = _quality_keep(s2, q2, 20, two_colour)
            assert got[rid]["seq1"] == s1[:k1] and got[rid]["qual1"] == q1[:k1]
            assert got[rid]["seq2"] == s2[:k2] and got[rid]["qual2"] == q2[:k2]


def test_poly_a_and_length_filter(spark):
    df = spark.createDataFrame(
        [("S", "r1", "CGTACGTACGTACGTACGTACG" + "A" * 15, "I" * 37, "T" * 12 + "ACGGTCAGTCAGGTCAGTCAGGCA",
          "I" * 36)], SCHEMA)
    out = rd.trim_poly_a(df).first()
    assert out["seq1"] == "CGTACGTACGTACGTACGTACG" and len(out["qual1"]) == 22
    assert out["seq2"] == "ACGGTCAGTCAGGTCAGTCAGGCA" and len(out["qual2"]) == 24
    assert rd.filter_pairs(df, 20).count() == 1
    assert rd.filter_pairs(df, 37).count() == 0


def test_landing_is_restartable(spark):
    # Made-up pairs: one good pair repeated, one with a bad base, one orphan,
    # one with a short quality string.
    rows = [("S1", "a", "ACGT", "@III", "TTGA", "IIII"), ("S1", "a", "ACGT", "@III", "TTGA", "IIII"),
            ("S1", "b", "ACXT", "IIII", "TTGA", "IIII"), ("S2", "c", "ACGT", "IIII", None, None),
            ("S2", "d", "ACGT", "IIII", "TTGA", "II")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = tempfile.mkdtemp(prefix="seqlake-land-")
    first = sorted(tuple(r) for r in land_pairs(df, out).collect())
    again = sorted(tuple(r) for r in land_pairs(df, out).collect())
    assert first == again == [("S1", "a", "ACGT", "@III", "TTGA", "IIII")]
    reasons = {r["read_id"]: r["reason"] for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert reasons == {"b": "bad base", "c": "missing mate", "d": "length mismatch"}


def test_position_profile_quantiles(spark):
    # Invented qualities 0..9 at position 1 for ten reads.
    rows = [("S", f"r{i}", "A", chr(33 + i), "C", "I") for i in range(10)]
    prof = rd.position_profile(spark.createDataFrame(rows, SCHEMA))
    r = prof.filter((F.col("mate") == 1) & (F.col("position") == 1)).first()
    assert (r["reads"], r["q25"], r["median_q"], r["q75"]) == (10, 2, 4, 7)
    assert r["a"] == 1.0 and r["mean_q"] == 4.5
