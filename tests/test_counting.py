"""Stranded feature counting against a straightforward per-pair reference."""

from __future__ import annotations

import os
import re
import tempfile
from collections import defaultdict

import pandas as pd

from seqlake.functions import partitioning
from seqlake.plans import streams
from seqlake.streaming import intake


def _blocks(cigar, start0):
    pos, out = start0, []
    for n, op in re.findall(r"(\d+)([MIDNSHP=X])", cigar):
        n = int(n)
        if op in "M=X":
            out.append((pos, pos + n))
        if op in "MDN=X":
            pos += n
    return out


def _reference_counts(aln: pd.DataFrame, feats: pd.DataFrame):
    aln = aln.drop_duplicates()
    exons = feats[feats["type"] == "exon"].copy()
    exons["gene"] = exons["attrs"].str.extract(r'gene_id\s+"([^"]*)"')[0]
    by_chrom = defaultdict(list)
    for g, c, s, e, st in zip(exons["gene"], exons["chrom"], exons["start"] - 1, exons["end"], exons["strand"]):
        by_chrom[c].append((s, e, st, g))
    counts = defaultdict(int)
    for (sample, _), grp in aln.groupby(["sample_id", "read_id"]):
        mapped = grp[((grp["flag"] & 4) == 0) & grp["chrom"].notna() & grp["start"].notna()]
        if mapped.empty:
            counts[(sample, "__not_aligned")] += 1
            continue
        if (mapped["nh"] > 1).any():
            counts[(sample, "__alignment_not_unique")] += 1
            continue
        if (mapped["mapq"] < 10).any():
            counts[(sample, "__too_low_aQual")] += 1
            continue
        genes = set()
        for _, row in mapped.iterrows():
            mate1 = (row["flag"] & 64) != 0
            rev = (row["flag"] & 16) != 0
            strand = ("-" if rev else "+") if mate1 else ("+" if rev else "-")
            for bs, be in _blocks(row["cigar"], int(row["start"]) - 1):
                for s, e, st, g in by_chrom.get(row["chrom"], []):
                    if st == strand and bs < e and s < be:
                        genes.add(g)
        key = "__no_feature" if not genes else ("__ambiguous" if len(genes) > 1 else genes.pop())
        counts[(sample, key)] += 1
    return counts


def test_stream_read_qc_totals(spark, small_dir):
    out = tempfile.mkdtemp(prefix="seqlake-stream-qc-")
    got = {r["sample_id"]: r for r in streams.stream_read_qc(spark, small_dir, out).collect()}
    raw = pd.read_parquet(os.path.join(small_dir, "read_pairs.parquet"))
    for sample, grp in raw.groupby("sample_id"):
        assert got[sample]["pairs"] == len(grp)
        assert got[sample]["orphans"] == int(grp["seq2"].isna().sum())
        assert got[sample]["bases1"] == int(grp["seq1"].str.len().sum())


def test_small_files_of_reads_stream_in_one_batch(spark, tmp_path):
    reads = spark.createDataFrame([(f"s{k % 2}", "ACGT", "AC" if k % 3 else None) for k in range(12)],
                                  "sample_id string, seq1 string, seq2 string")
    reads.repartition(12).write.parquet(f"{tmp_path}/reads")
    got = intake.run_read_qc_stream(spark, f"{tmp_path}/reads", f"{tmp_path}/out").collect()
    assert sorted((r.sample_id, r.pairs, r.orphans, r.bases1) for r in got) == [("s0", 6, 2, 24), ("s1", 6, 2, 24)]
    assert len([f for f in os.listdir(f"{tmp_path}/out/checkpoint/commits") if f.isdigit()]) == 1


def test_a_row_repeated_in_another_small_file_counts_once(spark, tmp_path):
    row = ("s", "r1", 64, "chr1", 11, 60, "20M", 1)
    rows = spark.createDataFrame([row], "sample_id string, read_id string, flag int, chrom string, start long, mapq int, "
                                        "cigar string, nh int").coalesce(1)
    for _ in range(2):
        rows.write.mode("append").parquet(f"{tmp_path}/alignments")
    exons = spark.createDataFrame([("g", "t", "chr1", 0, 100, "+")],
                                  "gene_id string, transcript_id string, chrom string, start long, end long, strand string")
    got = intake.run_gene_count_stream(spark, f"{tmp_path}/alignments", exons, f"{tmp_path}/out")
    assert {r.gene: r["count"] for r in got.collect() if r["count"]} == {"g": 1}


def test_more_alignments_meet_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10)
    rows = spark.range(1000).selectExpr("'S' AS sample_id", "cast(id AS string) AS read_id")
    assert partitioning.spread_rows(rows, "sample_id", "read_id").rdd.getNumPartitions() == 100
