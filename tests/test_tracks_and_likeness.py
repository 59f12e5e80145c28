"""Splice junctions, coverage, themes of gene sets, and likeness of responses and samples."""

from __future__ import annotations

import glob
import random
import re

import numpy as np
import pytest
from seqlake.operators import themes
from seqlake.plans import results
from tests.test_reports import span


def test_themes_join_sets_through_others(spark):
    sets = {"s1": range(0, 10), "s2": range(7, 17), "s3": range(14, 24), "s4": range(100, 110), "s5": range(24, 60)}
    shared = lambda a, b: len({*sets[a]} & {*sets[b]}) / len({*sets[a]} | {*sets[b]})
    share = 3 / 17
    assert shared("s1", "s2") == share and not shared("s1", "s3")
    names = list(sets)
    rows = np.array([(names.index(s), g) for s, genes in sets.items() for g in genes])
    assert themes.set_themes(rows[:, 0], rows[:, 1], share).tolist() == [0, 0, 0, 1, 2]
    assert themes.set_themes(rows[:, 0], rows[:, 1]).tolist() == [0, 1, 2, 3, 4]
    sets["s2"], sets["s3"] = range(5, 15), range(10, 20)
    found = [("c", "up", "GO", s, p) for s, p in zip(names, (0.03, 0.01, 0.01, 0.001, 0.04))] + [("c", "down", "GO", "s1", 0.1)]
    frame = spark.createDataFrame
    got = themes.pathway_themes(
        frame(found, "comparison string, direction string, source string, set_id string, pvalue double"),
        frame([("GO", s, None if s == "s4" else s.upper(), g) for s in names for g in sets[s]],
              "source string, set_id string, description string, entrez long"),
        frame([("c", g) for g in range(200)], "comparison string, entrez long"),
        frame([("c", "up", g) for g in (1, 6, 6, 19, 30)], "comparison string, direction string, entrez long"))
    assert sorted(map(tuple, got.collect())) == [
        ("c", "down", "GO", "s1", "S1", "s1", 1, 0), ("c", "up", "GO", "s1", "S1", "s2", 3, 3),
        ("c", "up", "GO", "s2", "S2", "s2", 3, 3), ("c", "up", "GO", "s3", "S3", "s2", 3, 3),
        ("c", "up", "GO", "s4", None, "s4", 1, 0), ("c", "up", "GO", "s5", "S5", "s5", 1, 1)]


def test_every_enriched_set_has_a_theme(spark, sf_dir):
    keys = ["comparison", "direction", "source", "set_id"]
    got = results.pathway_themes(spark, sf_dir).select(*keys).collect()
    assert got and sorted(got) == sorted(results.over_representation(spark, sf_dir).select(*keys).collect())
