"""Near-duplicate documents by SimHash, found through anchor points.

Two fingerprints that differ in few bits lie close to a common word of a
covering code, so it is enough to compare the fingerprints around each such
anchor. The 64 bits are taken in two halves: of two fingerprints at distance
``d``, one half differs in at most ``d // 2`` bits. Each half has the anchors of
a Hamming code on 31 bits with one free bit, whose covering radius is 1. A point
midway between two half prints is at most half their distance away from both,
and an anchor is at most 1 away from that point; each half print therefore goes
to every anchor within the covering radius plus half the half's threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.components import connected_components
from storelens.llm.fingerprints import simhash_column
from storelens.llm.tables import row_key, stored, whole_row

HALF = 0xFFFFFFFF
COVERING_RADIUS = 1
#: Fingerprints compared with all others of an anchor at a time.
ROWS_AT_A_TIME = 512
#: Fingerprints in a block of a crowded anchor; two blocks are compared in one task.
BLOCK = 8192


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Groups of documents linked by fingerprints at most ``max_distance`` bits apart.

    Returns a row per input row: the id, ``key`` (of id and text), ``fingerprint``
    (signed long), ``component`` (a fingerprint that stands for the group) and
    ``component_id``, the smallest id among all documents reachable over links. Null ids join groups but never name one, unless every
    id of the group is null. Texts without words share fingerprint 0. Repeated
    rows stay repeated.
    """
    id_, text = docs[id_col], docs[text_col]
    prints = stored(
        docs.select(
            id_.alias("id"), row_key(id_, text).alias("key"), simhash_column(text, shingle_words).alias("fingerprint")
        )
    )
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least_id")))
    roots = connected_components(links(distinct, max_distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "least_id"
    )
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    names = stored(rooted.join(named, "root").select("fingerprint", F.col("root").alias("component"), "component_id"))
    return prints.join(names, "fingerprint").select(F.col("id").alias(id_col), "key", "fingerprint", "component", "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Rows that repeat id and text are one document; null ids come last. Texts
    without words are near-duplicates of each other; no documents, no rows.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    first = F.min(F.struct(F.isnull(id_col), id_col, "key"))["key"]
    kept = stored(groups.groupBy("component").agg(first.alias("key")).select(F.col("key.a").alias("_a"), F.col("key.b").alias("_b")))
    key = row_key(docs[id_col], docs[text_col])
    keyed = docs.select(whole_row(docs), key["a"].alias("_a"), key["b"].alias("_b"))
    return keyed.join(kept, ["_a", "_b"], "left_semi").dropDuplicates(["_a", "_b"]).select("_row.*")


def links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Edges ``u``, ``v`` that connect all distinct ``fingerprint`` values at most ``max_distance`` bits apart.

    Not every close pair is an edge: around an anchor, each connected group is
    a star, so a group of n prints costs n - 1 edges.
    """
    around = neighbourhoods(prints, max_distance).where(F.size("near") > 1)
    first, second = F.col("near")[0], F.col("near")[1]
    pairs = around.where((F.size("near") == 2) & (F.bit_count(first.bitwiseXOR(second)) <= max_distance))
    groups = around.where(F.size("near") > 2).select("near")

    def stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for near in batch["near"]:
                edges = star_edges(np.asarray(near, np.int64).view(np.uint64), max_distance)
                yield pd.DataFrame(edges.view(np.int64), columns=["u", "v"])

    return pairs.select(first.alias("u"), second.alias("v")).union(groups.mapInPandas(stars, "u long, v long")).distinct()


def neighbourhoods(prints: DataFrame, max_distance: int, block: int = BLOCK) -> DataFrame:
    """Arrays ``near`` of fingerprints around an anchor, such that all close pairs share one.

    An anchor with more than two blocks of fingerprints has an array for each
    pair of its blocks, so that many tasks share the work. Such anchors are told
    from a sample, which decides on the size of the arrays only; there are so few
    of them that they are broadcast.
    """
    print_ = F.col("fingerprint")
    low, high = print_.bitwiseAND(F.lit(HALF)), F.shiftrightunsigned(print_, 32)
    anchors = F.explode(F.concat(_anchors(low, 0, max_distance), _anchors(high, 1, max_distance))).alias("anchor")
    one_in = max(block // 256, 1)
    sample = prints.where(F.pmod(F.xxhash64(print_), F.lit(one_in)) == 0).select(anchors)
    blocks = F.ceil(F.count("*") * one_in / block).alias("blocks")
    crowded = sample.groupBy("anchor").agg(blocks).where(F.col("blocks") > 2)

    own, n = F.pmod(F.xxhash64(print_, F.lit(1)), F.col("blocks")), F.col("blocks")
    others = F.filter(F.sequence(F.lit(0).cast("long"), n - 1), lambda other: other != own)
    pairs = F.transform(others, lambda other: F.least(own, other) * n + F.greatest(own, other))
    return (
        prints.select(print_, anchors)
        .join(F.broadcast(crowded), "anchor", "left")
        .select(print_, "anchor", F.explode(F.when(F.isnull(n), F.array(F.lit(0).cast("long"))).otherwise(pairs)).alias("pair"))
        .groupBy("anchor", "pair")
        .agg(F.collect_list("fingerprint").alias("near"))
    )


def _anchors(half: Column, which: int, max_distance: int) -> Column:
    """The anchors near a half print, as longs that also name the half.

    Bits 1 to 31 have their own number as parity check and the free bit has 0,
    so flipping any set of bits whose numbers combine to the print's syndrome
    leads to an anchor.
    """
    reach = COVERING_RADIUS + (max_distance // 2 + 1) // 2
    flips: list[list[int]] = [[] for _ in range(32)]
    for n in range(reach + 1):
        for bits in combinations(range(32), n):
            flips[reduce(xor, bits, 0)].append(sum(1 << b for b in bits))
    syndrome = F.lit(0)
    for check in range(5):
        mask = sum(1 << b for b in range(32) if b >> check & 1)
        syndrome = syndrome + F.bit_count(half.bitwiseAND(F.lit(mask))) % 2 * (1 << check)
    table = F.array(*[F.array(*[F.lit(f).cast("long") for f in row]) for row in flips])
    return F.transform(table[syndrome], lambda flip: half.bitwiseXOR(flip) + F.lit(which << 32))


def star_edges(prints: np.ndarray, max_distance: int) -> np.ndarray:
    """Pairs (centre, member) that span the groups of the unsigned ``prints`` linked at ``max_distance`` bits or fewer."""
    rest, found = prints, []
    while len(rest) > 1:
        centre, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            close = np.zeros(len(rest), bool)
            for i in range(0, len(front), ROWS_AT_A_TIME):
                apart = np.bitwise_count(front[i : i + ROWS_AT_A_TIME, None] ^ rest)
                close |= (apart <= max_distance).any(axis=0)
            front, rest = rest[close], rest[~close]
            found.append(np.column_stack((np.full(len(front), centre), front)))
    return np.concatenate(found) if found else np.empty((0, 2), np.uint64)
