"""Rare inputs that once lost rows, stopped a job or gave a wrong value.  All reads and tables are made up."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from seqlake.functions import stats
from seqlake.functions.adapters import adapter_cut_positions
from seqlake.operators import de, reads
from seqlake.plans import results
from seqlake.sources.sinks import write_parquet


def test_reads_without_bases_do_not_stop_the_summary(spark):
    frame = spark.createDataFrame([("s", "r", "NNN", "###", "NNN", "###"), ("s", "q", "", "", "", "")], reads.PAIR_COLS)
    assert {r.gc for r in reads.read_stats(frame).collect()} == {None}
    assert reads.qc_summary(frame, "raw").first().gc1 is None


def test_a_trailing_line_break_is_a_bad_base(spark):
    frame = spark.createDataFrame([("s", "r", "ACG\n", "IIII", "ACGT", "IIII")], reads.PAIR_COLS)
    assert reads.valid_pairs(frame).count() == 0


def test_fisher_p_keeps_its_order_below_the_smallest_double():
    logs = stats.log_hypergeom_upper([3000, 2900], [18150] * 2, [3100, 3000], [3050, 2950])
    assert np.isfinite(logs).all() and (logs < -750).all()
    exact = sum(math.comb(20, x) * math.comb(80, 30 - x) for x in range(9, 21)) / math.comb(100, 30)
    assert math.isclose(stats.hypergeom_upper([9], [100], [20], [30])[0], exact, rel_tol=1e-9)


def test_shrinkage_takes_the_higher_of_two_modes():
    got = de.cauchy_posterior_mode.func(*map(pd.Series, ([10.0, 10.0], [3.0, 0.1], [0.1, 0.1])))
    grid = np.linspace(0, 10, 2_000_001)
    for lfc, se in ((got.lfc[0], 3.0), (got.lfc[1], 0.1)):
        height = -(grid - 10) ** 2 / (2 * se * se) - np.log(0.01 + grid ** 2)
        assert abs(lfc - grid[height.argmax()]) < 1e-4


def test_adapter_with_a_missing_or_added_base_is_cut():
    adapter, read = "AGATCGGAAGAGCACACGTC", "TTGCATTGCATTTTGGCCTT"
    reads_ = [read + adapter[:8] + adapter[9:] + "TT", read + adapter[:8] + "T" + adapter[8:], read + adapter, read]
    assert adapter_cut_positions(reads_, adapter).tolist() == [20, 20, 20, 20]


def test_genes_of_the_smallest_mean_are_tested(spark):
    rows = [("c", f"g{i}", float(i + 1), 1e-4) for i in range(8)]
    got = de.independent_filter(spark.createDataFrame(rows, "comparison string, gene string, baseMean double, pvalue double"))
    assert got.filter("padj is null").count() == 0


def test_rewritten_table_holds_no_earlier_partitions(spark, tmp_path):
    frame, path = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), str(tmp_path / "t")
    write_parquet(frame, path, ["k"])
    assert write_parquet(frame.filter("k = 'a'"), path, ["k"]).count() == 1


def test_enriched_sets_can_be_written_and_read_back(spark, tmp_path):
    genes = range(40)
    tables = {
        "de_results": spark.createDataFrame(
            [("A_vs_B", f"g{i}", 50.0, 2.0 if i < 10 else 0.1, 0.1, 0.01, 0.01 if i < 10 else 0.9) for i in genes],
            "comparison string, gene string, baseMean double, log2FoldChange double, lfcSE double, pvalue double, padj double"),
        "id_map": spark.createDataFrame([("SYMBOL", f"g{i}", i) for i in genes], "id_type string, id string, entrez long"),
        "gene_sets": spark.createDataFrame(
            [("KEGG", "drawn", "d", list(range(10))), ("KEGG", "others", "o", list(range(9, 40)))],
            "source string, set_id string, description string, members array<long>")}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    before = spark.conf.get("spark.sql.caseSensitive")
    try:
        results.over_representation(spark, str(tmp_path)).write.parquet(f"{tmp_path}/out")
        row = spark.read.parquet(f"{tmp_path}/out").first()
        assert (row.set_id, row.k, row["n"], row["M"], row["N"]) == ("drawn", 10, 10, 10, 40)
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)
