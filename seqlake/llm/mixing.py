"""Mix documents so that their tokens meet target shares by source, language and topic.

Tokens are counted for each combination of source, language and topic.
Iterative proportional fitting then scales these cells, margin by margin, until
all three margins meet their targets.  A document's rate is that of its cell: it
is repeated as often as the rate's whole part says, and once more with the
probability of the rest, drawn from a hash of its id, so reruns agree.

Sources may be many and keep one row each; languages and topics are few, and a
pass over the sources sums up both.  Cells without tokens stay empty, so targets
that only they could meet are approached as far as the others allow.  Null
margins form a group of their own.  Texts without words weigh nothing and are
never drawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.llm.common import read_table
from seqlake.sources.sinks import materialize

# Sources get shares in proportion to their tokens to this power, which lifts small ones.
SOURCE_POWER = 0.7
# Relative shares; groups that are not named share the rest as they are.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
TOPIC_SHARES = {"prose": 0.85, "table": 0.1, "noise": 0.05}
# Tokens drawn, as a share of all.
BUDGET = 0.5
ROUNDS = 30
TOLERANCE = 1e-3
# Combinations of language and topic that one source row may hold.
MOST_GROUPS = 10_000

MARGINS = ("lang", "topic")


def text_topic(text: Column) -> Column:
    """What kind of text it is, from its marks: table rows, symbol noise or prose."""
    size = F.char_length(text)
    return (F.when(F.regexp_count(text, F.lit(r" \| ")) * 40 > size, "table")
            .when(F.regexp_count(text, F.lit(r"[#*$%&<>!]")) * 20 > size, "noise").otherwise("prose"))


def token_weight(text: Column) -> Column:
    """Words of the text, as its weight in tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _known(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def token_cells(weighted: DataFrame) -> DataFrame:
    """A row for each source, with the tokens of its languages and topics in ``cells``."""
    cells = weighted.groupBy("source", *MARGINS).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0")
    return cells.groupBy("source").agg(F.sum("tokens").alias("total"),
                                       F.collect_list(F.struct(*MARGINS, "tokens")).alias("cells"))


def _targets(shares: dict[str, float], found: dict[str, float]) -> dict[str, float]:
    """Target shares of the groups found, those without a named share keeping their own."""
    total = sum(found.values())
    raw = {k: shares[k] if k in shares else v / total for k, v in found.items()}
    return {k: v / sum(raw.values()) for k, v in raw.items()}


def _factor(factors: dict[str, float], column: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in factors.items() for x in pair])[column]


def rake(sources: DataFrame, shares: dict[str, dict[str, float]], source_power: float = SOURCE_POWER,
         rounds: int = ROUNDS) -> tuple[DataFrame, dict[str, dict[str, float]]]:
    """Fit the cells of ``token_cells`` to the targets.

    Gives the sources with their ``factor``, and the factor of each language and
    topic.  A cell's tokens times its three factors are its share of the mix.
    """
    groups = sources.select(F.explode("cells").alias("c")).groupBy("c.lang", "c.topic").agg(
        F.sum("c.tokens").alias("tokens")).limit(MOST_GROUPS + 1).collect()
    if len(groups) > MOST_GROUPS:
        raise ValueError(f"over {MOST_GROUPS} combinations of language and topic: group them first")
    found = {m: {} for m in MARGINS}
    for g in groups:
        for m in MARGINS:
            found[m][g[m]] = found[m].get(g[m], 0) + g.tokens
    factors = {m: dict.fromkeys(found[m], 1.0) for m in MARGINS}
    if not groups:
        return sources.withColumn("factor", F.lit(0.0)), factors
    targets = {m: _targets(shares.get(m, {}), found[m]) for m in MARGINS}
    lifted = sources.agg(F.sum(F.pow("total", F.lit(source_power)))).first()[0]
    target = F.pow("total", F.lit(source_power)) / lifted

    def scaled() -> DataFrame:
        """The sources' factors, given those of languages and topics."""
        weight = lambda c: c["tokens"] * _factor(factors["lang"], c["lang"]) * _factor(factors["topic"], c["topic"])
        held = F.aggregate("cells", F.lit(0.0), lambda s, c: s + weight(c))
        return sources.withColumn("factor", target / held)

    for _ in range(rounds):
        off = 0.0
        for m in MARGINS:
            c = F.col("c")
            weight = (c["tokens"] * F.col("factor") * _factor(factors["lang"], c["lang"])
                      * _factor(factors["topic"], c["topic"]))
            sums = scaled().select("factor", F.explode("cells").alias("c")).groupBy(c[m].alias("k")).agg(
                F.sum(weight).alias("w")).collect()
            for k, w in sums:
                off = max(off, abs(w - targets[m][k]))
                factors[m][k] *= targets[m][k] / w
        if off < TOLERANCE:
            break
    return scaled(), factors


def mix_documents(docs: DataFrame, shares: dict[str, dict[str, float]] | None = None, budget: float = BUDGET,
                  source_power: float = SOURCE_POWER, seed: int = 17) -> DataFrame:
    """The documents drawn, with ``mix`` added: their topic, tokens, rate and number of copies.

    A column of that name is replaced.  Rows that repeat an id are drawn together.
    """
    docs = docs.drop("mix")
    shares = shares or {"lang": LANGUAGE_SHARES, "topic": TOPIC_SHARES}
    weighted = docs.select(_known("source").alias("source"), _known("lang").alias("lang"),
                           _known(text_topic(F.col("text"))).alias("topic"), token_weight(F.col("text")).alias("tokens"))
    sources = materialize(token_cells(weighted))
    fitted, factors = rake(sources, shares, source_power)
    total = sources.agg(F.sum("total")).first()[0] or 0
    rates = materialize(fitted.select(F.col("source").alias("_mixed_source"), F.col("factor").alias("_mixed_factor")))
    marked = docs.select(F.struct("*").alias("row"), _known("source").alias("source"), _known("lang").alias("lang"),
                         _known(text_topic(F.col("text"))).alias("topic"),
                         token_weight(F.col("text")).alias("tokens")).join(
        rates, F.col("source") == F.col("_mixed_source"))
    if not factors["lang"]:
        return marked.filter("false").select("row.*", _mix(F.lit(0.0), seed))
    rate = (F.col("_mixed_factor") * _factor(factors["lang"], F.col("lang"))
            * _factor(factors["topic"], F.col("topic")) * (budget * total))
    return marked.filter("tokens > 0").select("row.*", _mix(rate, seed)).filter("mix.copies > 0")


def _mix(rate: Column, seed: int) -> Column:
    draw = F.pmod(F.xxhash64(F.col("row.doc_id"), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return F.struct("topic", "tokens", rate.alias("rate"),
                    (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).alias("copies")).alias("mix")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` drawn for the target mix, with their rate and copies."""
    return mix_documents(read_table(spark, folder, "documents")).select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", "mix.*")
