"""Documents of several sources mixed to target weights.

Every source is cut into blocks by a hash of its documents. A source that is to
give more words than it has repeats whole blocks. A tree of multivariate
hypergeometric draws splits the sources' block counts among the output shards,
and each shard then gets its own stretch of the source's shuffled blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS = 1024
#: A source's plan is broadcast up to this many bytes for all sources together.
BROADCAST_BYTES = 64 << 20


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    most_repeats: int = 3,
    shards: int = 64,
    seed: int = 0,
    into: str = "mix",
) -> DataFrame:
    """``docs`` with a struct column ``into`` that says what the mix takes of each.

    ``weights`` names the weight of each source, or is repeated over the sources
    in code-point order, null last. The mix has as many words as all documents.
    No source gives more than ``most_repeats`` times its words; what it cannot
    give is shared by the others. The struct holds ``size`` (words),
    ``source_size``, ``target`` (words wanted of the source), ``shards`` (one
    output shard for each time that the document is taken) and ``draw`` (a random
    long to order a shard by). A column already named ``into`` is replaced.

    The same rows and seed give the same mix, however they are partitioned.
    Repeated rows are taken alike. Null texts have size 0, a null source is a
    source of its own, and no documents give no rows. The driver gets a row per
    source and block, at most ``BLOCKS`` for each source whatever its size.
    """
    id_, text, source = docs[id_col], docs[text_col], docs[source_col]
    draw = F.xxhash64(F.lit(seed), F.isnull(id_), id_, text)
    block = F.pmod(draw, F.lit(BLOCKS)).cast("int")
    found = (
        docs.select(source.alias("source"), block.alias("block"), word_count(text).alias("size"))
        .groupBy("source", "block")
        .agg(F.sum("size").alias("size"))
        .collect()
    )
    sources = sorted({row["source"] for row in found}, key=lambda s: (s is None, s or ""))
    sizes = np.zeros((len(sources), BLOCKS), np.int64)
    exists = np.zeros((len(sources), BLOCKS), bool)
    place = {source: i for i, source in enumerate(sources)}
    for row in found:
        sizes[place[row["source"]], row["block"]] = row["size"]
        exists[place[row["source"]], row["block"]] = True
    if isinstance(weights, Mapping):
        weight = [weights.get(s, 0.0) for s in sources]
    else:
        weight = [weights[i % len(weights)] for i in range(len(sources))]
    targets = share_out(sizes.sum(axis=1), np.array(weight, float), most_repeats)

    random = np.random.default_rng(seed)
    decks = [draw_blocks(sizes[i], exists[i], targets[i], random) for i in range(len(sources))]
    quotas = split_quotas(np.array([len(deck) for deck in decks], np.int64), shards, random)
    rows = []
    for i, deck in enumerate(decks):
        given: list[list[int]] = [[] for _ in range(BLOCKS)]
        for taken, shard in zip(deck, np.repeat(np.arange(shards), quotas[:, i]).tolist(), strict=True):
            given[taken].append(shard)
        rows.append((sources[i], int(sizes[i].sum()), float(targets[i]), given))
    plan = docs.sparkSession.createDataFrame(
        rows, "_source string, _source_size long, _target double, _shards array<array<int>>"
    )
    if len(sources) * BLOCKS * most_repeats * 12 <= BROADCAST_BYTES:
        plan = F.broadcast(plan)
    mix = F.struct(
        word_count(text).alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        F.get("_shards", block).alias("shards"),
        draw.alias("draw"),
    )
    kept = [docs[c] for c in docs.columns if c != into]
    return docs.join(plan, source.eqNullSafe(plan["_source"])).select(*kept, mix.alias(into))


def mixed(planned: DataFrame, into: str = "mix") -> DataFrame:
    """The documents of a planned mix, each as often as it is taken, dealt to their shards and shuffled there."""
    columns = [c for c in planned.columns if c != into]
    draw = F.xxhash64(F.col(f"{into}.draw"), F.col("_copy"))
    return (
        planned.select(*columns, into, F.posexplode(f"{into}.shards").alias("_copy", "_shard"))
        .select(*columns, "_shard", draw.alias("_draw"))
        .repartition("_shard")
        .sortWithinPartitions("_shard", "_draw")
        .select(*columns)
    )


def share_out(sizes: np.ndarray, weights: np.ndarray, most_repeats: float) -> np.ndarray:
    """Words wanted of each source: all sizes together, by weight, up to ``most_repeats`` times a source's size."""
    targets, left, open_ = np.zeros(len(sizes)), float(np.sum(sizes)), weights > 0
    while open_.any():
        share = np.where(open_, weights, 0) * left / weights[open_].sum()
        above = open_ & (share > most_repeats * sizes)
        if not above.any():
            return np.where(open_, share, targets)
        targets[above] = most_repeats * sizes[above]
        left -= targets[above].sum()
        open_ &= ~above
    return targets


def draw_blocks(sizes: np.ndarray, exists: np.ndarray, target: float, random: np.random.Generator) -> list[int]:
    """Shuffled blocks whose sizes add up as near to ``target`` as they can.

    Blocks repeat only after all have been drawn, each time in a new order.
    """
    blocks, total, deck = np.flatnonzero(exists), int(sizes.sum()), []
    if not total:
        return deck
    rounds = int(target // total)
    for _ in range(rounds):
        deck += random.permutation(blocks).tolist()
    left, passed = target - rounds * total, []
    for block in random.permutation(blocks).tolist():
        if sizes[block] <= left:
            deck.append(block)
            left -= sizes[block]
        else:
            passed.append(block)
    nearest = min(passed, key=lambda b: sizes[b], default=None)
    if nearest is not None and sizes[nearest] < 2 * left:
        deck.append(nearest)
    return deck


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Block counts by shard and source that add up to ``quotas``, with shards of equal size but for one block."""
    if shards == 1 or not len(quotas):
        return np.broadcast_to(quotas, (shards, len(quotas)))
    left = shards // 2
    drawn = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate((split_quotas(drawn, left, random), split_quotas(quotas - drawn, shards - left, random)))
