"""Mixing sources to target weights by fitting length counts to word budgets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.llm.words import carrying_others, text_key, word_count
from pagesift.operators.ranking import ranked, same, stored

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_PASSES = 2
DP_WORDS = 16_384


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """Add ``target``: words that each source should give.

    The sources, by name with NULL last, take the weights in turn and divide
    ``share`` times all words.  No source gives more than ``passes`` times what
    it has; the excess goes to the others by weight.  At the end every target is
    ``min(cap, level * weight)`` for one level.  It rises from pass to pass until
    no further source reaches its cap.  Each pass brings one row per weight to
    the driver, so there may be as many sources as a crawl has sites.
    """
    numbered = ranked(totals.withColumn("unnamed", F.col("source").isNull()), [], ["unnamed", "source"], "number")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    cap = F.col("source_size") * float(passes)
    sources = stored(numbered.select("source", "source_size", F.get(cycle, F.col("number") % len(weights)).alias("weight")),
                     "sources")
    level, n_full = 0.0, -1
    while True:
        full = cap < F.lit(level) * F.col("weight")
        by_weight = sources.groupBy("weight").agg(
            F.sum("source_size").alias("words"), F.sum(F.when(full, F.col("source_size")).otherwise(0)).alias("full_words"),
            F.count_if(full).alias("full"), F.count_if(~full).alias("open")).orderBy("weight").collect()
        open_weight = sum(r["open"] * r["weight"] for r in by_weight)
        if not open_weight:
            level = float("inf")
            break
        before, n_full = n_full, sum(r["full"] for r in by_weight)
        if n_full == before:
            break
        level = (share * sum(r["words"] for r in by_weight) - passes * sum(r["full_words"] for r in by_weight)) / open_weight
    return sources.select("source", "source_size", F.least(cap, F.lit(level) * F.col("weight")).alias("target"))


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int, dp_words: int = DP_WORDS) -> np.ndarray:
    """How many documents of each length to take so that their words come closest to ``budget`` from below.

    First every length gives its proportional share.  Single further documents,
    those with the largest remainders first, bring the open budget below
    ``dp_words``; then a bounded-knapsack table over the counts still free fills
    it to the word wherever some combination allows that.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    exact = counts * (budget / total)
    take = np.floor(exact).astype(np.int64)
    rest = budget - int((lengths * take).sum())
    for i in np.lexsort((lengths, take - exact)):
        if rest <= dp_words:
            break
        if take[i] < counts[i] and lengths[i] <= rest:
            take[i] += 1
            rest -= int(lengths[i])
    # Bit t of ``reachable`` is set when some free documents hold t words together.  Counts are
    # split into powers of two; ``steps`` keeps the totals that each part was the first to reach.
    reachable, mask, steps = 1, (1 << (rest + 1)) - 1, []
    for i in np.argsort(-lengths, kind="stable"):
        free, size, part = int(min(counts[i] - take[i], rest // lengths[i])), int(lengths[i]), 1
        while free > 0 and not reachable >> rest & 1:
            part = min(part, free)
            new = (reachable << (size * part)) & mask & ~reachable
            if new:
                steps.append((i, part, new))
                reachable |= new
            free, part = free - part, part * 2
        if reachable >> rest & 1:
            break
    at = reachable.bit_length() - 1
    for i, part, new in reversed(steps):
        if new >> at & 1:
            take[i] += part
            at -= int(lengths[i]) * part
    return take


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE,
                passes: int = MAX_PASSES, seed: int = 7, dp_words: int = DP_WORDS,
                also: Sequence[str] = ()) -> DataFrame:
    """One row per document: how often the mix takes it.

    Documents are counted by source and exact length in words.  Each source's
    budget becomes whole passes over the source plus a number of documents of
    each length (`fit_counts`); which ones is settled by a seeded order within
    the length.  Only the counts meet in one task, never the documents.

    Result: ``doc_id, source, size, source_size, target, copies, taken``.  A
    NULL or blank text has no words and is never taken.  NULL is a source of its
    own.  Rows that repeat a ``doc_id`` count one by one.  The same documents
    always give the same mix.  Columns named in ``also`` are added to the result
    and settle the order of rows with the same ``doc_id``.
    """
    sized = stored(docs.select("doc_id", "source", *also, word_count("text").alias("size")), "sizes")
    counted = stored(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "lengths")
    targets = source_targets(counted.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
                             weights, share, passes)
    histogram = counted.alias("h").join(targets.alias("t"), same([F.col("h.source")], [F.col("t.source")])).select(
        "h.source", "size", "n", "source_size", "target")

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ignore_index=True)
        used = (rows["size"] > 0).to_numpy()
        size, target = int(rows["source_size"][0]), float(rows["target"][0])
        whole = min(passes, int(target // size)) if size else 0
        extra = np.zeros(len(rows), np.int64)
        if used.any() and whole < passes:
            extra[used] = fit_counts(rows["size"].to_numpy()[used], rows["n"].to_numpy()[used],
                                     round(target - whole * size), dp_words)
        return rows.assign(whole=whole * used, extra=extra)

    planned = stored(histogram.groupBy("source").applyInPandas(
        plan, "source string, size long, n long, source_size long, target double, whole long, extra long"), "plan")
    placed = ranked(sized.withColumn("draw", F.xxhash64("doc_id", F.lit(seed))), ["source", "size"], ["draw", "doc_id", *also])
    copies = F.col("p.whole") + (F.col("rank") < F.col("p.extra")).cast("long")
    return (placed.alias("d").join(planned.alias("p"), same([F.col("d.source"), F.col("d.size")],
                                                           [F.col("p.source"), F.col("p.size")]))
            .select("d.doc_id", "d.source", "d.size", "p.source_size", "p.target", copies.alias("copies"),
                    (copies * F.col("d.size")).alias("taken"), *[F.col(f"d.{c}") for c in also]))


@carrying_others
def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, left out, once or repeated as `mix_sources` says.

    Documents are known by ``doc_id``, source and text.  Of rows equal in all
    three, some may be taken once more than the others; only those are ranked.
    """
    keys = ["doc_id", "source", "mixed_text"]
    keyed = docs.withColumn("mixed_text", text_key("text"))
    least = F.min("copies")
    copies = stored(
        mix_sources(keyed, also=["mixed_text"], **options)
        .groupBy(*[F.col(c).alias(f"plan_{i}") for i, c in enumerate(keys)])
        .agg(least.alias("mixed_copies"), (F.sum("copies") - least * F.count("*")).alias("mixed_more"))
        .where("mixed_copies + mixed_more > 0"), "copies")

    def planned(part: DataFrame) -> DataFrame:
        on = same([keyed[c] for c in keys], [part[f"plan_{i}"] for i in range(len(keys))])
        return keyed.join(part, on).select(*keyed.columns, "mixed_copies", "mixed_more")

    uneven = copies.where("mixed_more > 0")
    if uneven.isEmpty():
        taken = planned(copies)
    else:
        placed = ranked(stored(planned(uneven), "uneven").withColumn("mixed_place", F.monotonically_increasing_id()),
                        keys, ["mixed_place"], "mixed_rank")
        more = (F.col("mixed_rank") < F.col("mixed_more")).cast("long")
        taken = planned(copies.where("mixed_more = 0")).unionByName(
            placed.withColumn("mixed_copies", F.col("mixed_copies") + more).drop("mixed_place", "mixed_rank"))
    return (taken.where("mixed_copies > 0")
            .withColumn("mixed_copy", F.explode(F.sequence(F.lit(1), F.col("mixed_copies").cast("int"))))
            .select(*docs.columns))
