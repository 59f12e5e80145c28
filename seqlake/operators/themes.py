"""Themes: enriched gene sets that share many genes, joined directly or through others."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Share of common genes, among all of two sets, from which they are linked.
LINKED_SHARE = 0.2
FAMILY = ("comparison", "direction", "source")


def set_themes(set_ids: np.ndarray, genes: np.ndarray, linked_share: float = LINKED_SHARE) -> np.ndarray:
    """Number of the theme of each set, from (set number, gene number) rows without repeats.

    Each set in turn counts the genes it shares with all others through lists of the sets of each gene, so memory is
    that of the rows, not of all pairs of sets.
    """
    n = set_ids.max(initial=-1) + 1
    size = np.bincount(set_ids, minlength=n)
    by_gene, by_set = np.argsort(genes, kind="stable"), np.argsort(set_ids, kind="stable")
    owners, held = set_ids[by_gene], genes[by_set]
    gene_at = np.concatenate([[0], np.cumsum(np.bincount(genes))])
    set_at = np.concatenate([[0], np.cumsum(size)])
    theme, found = np.full(n, -1), 0
    for first in range(n):
        if theme[first] >= 0:
            continue
        theme[first], waiting = found, [first]
        while waiting:
            k = waiting.pop()
            sharing = np.concatenate([owners[gene_at[g]:gene_at[g + 1]] for g in held[set_at[k]:set_at[k + 1]]])
            shared = np.bincount(sharing, minlength=n)
            near = np.flatnonzero((shared >= linked_share * (size + size[k] - shared)) & (shared > 0) & (theme < 0))
            theme[near] = found
            waiting.extend(near)
        found += 1
    return theme


def pathway_themes(enriched: DataFrame, members: DataFrame, universe: DataFrame, foreground: DataFrame) -> DataFrame:
    """The theme of every enriched set, named after its set with the smallest p-value.

    ``enriched`` are rows of over_representation with their p-values, ``members`` (source, set_id, description,
    entrez), ``universe`` (comparison, entrez) and ``foreground`` (comparison, direction, entrez).  Sets are compared
    by their genes in the universe.  A task takes the sets found in one comparison, direction and source; their number
    depends on the annotation, not on the amount of reads.
    """
    changed = foreground.select("comparison", "direction", "entrez").distinct().withColumn("changed", F.lit(True))
    rows = (enriched.select(*FAMILY, "set_id", "pvalue")
            .join(members.select("source", "set_id", "entrez").distinct(), ["source", "set_id"])
            .join(universe.select("comparison", "entrez").distinct(), ["comparison", "entrez"])
            .join(changed, ["comparison", "direction", "entrez"], "left")
            .select(*FAMILY, "set_id", "pvalue", "entrez", F.coalesce("changed", F.lit(False)).alias("changed")))

    def join_sets(family: pd.DataFrame) -> pd.DataFrame:
        # Sets are numbered by p-value, so the first of a theme names it.
        sets = family[[*FAMILY, "set_id", "pvalue"]].drop_duplicates("set_id").sort_values(["pvalue", "set_id"])
        number = pd.Series(np.arange(len(sets)), sets["set_id"])
        of_row = number.loc[family["set_id"]].to_numpy()
        theme = set_themes(of_row, pd.factorize(family["entrez"])[0])
        hits = family.assign(theme=theme[of_row])[family["changed"]].groupby("theme")["entrez"].nunique()
        _, first, place, size = np.unique(theme, return_index=True, return_inverse=True, return_counts=True)
        return sets.drop(columns="pvalue").assign(
            theme=sets["set_id"].to_numpy()[first][place], n_sets=size[place],
            n_genes=hits.reindex(theme, fill_value=0).to_numpy())

    joined = rows.groupBy(*FAMILY).applyInPandas(
        join_sets, "comparison string, direction string, source string, set_id string, theme string, n_sets long, n_genes long")
    names = members.groupBy("source", "set_id").agg(F.min("description").alias("description"))
    return joined.join(names, ["source", "set_id"], "left").select(
        *FAMILY, "set_id", "description", "theme", "n_sets", "n_genes")
