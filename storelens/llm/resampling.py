"""Drawing the documents that resemble a target collection most.

Word runs are hashed into buckets, and the shares of the buckets in both
collections give each bucket a gain. A document weighs the mean gain of its word
runs; noise that depends on its id turns the highest scores into a random
sample without replacement that favours heavy documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from storelens.llm.tables import stored
from storelens.llm.words import folded_words
from storelens.operators.ranking import running_total

#: Share of the rows on either side of the expected cutoff that the first bracket takes in.
SLACK = 0.005
WEIGHT = StructType([StructField(name, LongType()) for name in ("n_words", "n_features", "weight")])


def word_runs(text: bytes | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """How many words a text has, and the bucket of each run of 1 to ``longest`` of them, repeats included."""
    words = folded_words(text)
    runs = (map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False)) for n in range(2, longest + 1))
    return len(words), np.fromiter(map(crc32, chain(words, *runs)), np.int64) % buckets


def bucket_counts(docs: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = 10000) -> np.ndarray:
    """How many word runs of all texts fall in each bucket.

    Every task adds up its own texts first, so it shuffles ``buckets`` numbers at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(word_runs(text.as_py(), longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = docs.select(docs[text_col].cast("binary")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much likelier a bucket is in the target, rounded down.

    Each bucket counts one run more than it has, so none is impossible.
    """
    in_target, in_source = (int(counts.sum()) + len(counts) for counts in (target, source))
    pairs = zip(target.tolist(), source.tolist(), strict=True)
    ratios = ((t + 1) * in_source / ((s + 1) * in_target) for t, s in pairs)
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def importance_weight(text: Column, gains: np.ndarray, longest: int = 1) -> Column:
    """A struct of ``n_words``, ``n_features`` (word runs) and ``weight``, their mean gain rounded down.

    Null and empty texts have zeros throughout.
    """

    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            n_words, found = word_runs(text.as_py(), longest, len(gains))
            rows.append((n_words, len(found), int(gains[found].sum()) // max(len(found), 1)))
        columns = np.array(rows, np.int64).reshape(-1, len(WEIGHT)).T
        return pa.StructArray.from_arrays([pa.array(column) for column in columns], names=WEIGHT.names)

    return F.arrow_udf(weigh, WEIGHT)(text.cast("binary"))


def noisy_score(weight: Column, id_: Column, seed: int) -> Column:
    """``weight`` with Gumbel noise in thousandths that hangs on ``seed`` and the id alone; a null id counts as empty."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit("")))
    hashed = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return weight + F.floor(-1000 * F.log(-F.log((hashed + 0.5) / float(1 << 32))))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
    longest: int = 1,
    buckets: int = 10000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document's id, ``n_words``, ``n_features``, ``weight``, ``score`` and, if it is drawn, ``rank``.

    ``target`` holds texts of the wanted kind in ``text_col``. Of the documents
    with ``least_words`` or more, the ``percent`` highest scores are drawn,
    rounded down; ties go to the smaller id, a null one first. ``rank`` counts
    from 1 in that order and is null for the rest. Null and empty texts have
    zeros and are never drawn unless ``least_words`` is 0. Repeated rows count
    each for itself. Without documents there are no rows; without target texts
    the documents' most even words weigh most. Other columns of either table
    are ignored.
    """
    gains = bucket_gains(*(bucket_counts(table, text_col, longest, buckets) for table in (target, docs)))
    weighed = docs.select(docs[id_col].alias("id"), importance_weight(docs[text_col], gains, longest).alias("w"))
    scored = weighed.select("id", "w.*", noisy_score(F.col("w.weight"), F.col("id"), seed).alias("score"))
    rows = stored(scored.withColumn("row", F.monotonically_increasing_id()))
    able = F.col("n_words") >= least_words
    wanted = rows.where(able).count() * percent // 100
    # structs compare field by field, nulls first
    order = F.struct((-F.col("score")).alias("score"), "id", "row")
    drawn = able & (order <= last_drawn(rows.where(able), order, wanted)) if wanted else F.lit(False)
    ranked = running_total(rows.where(drawn), [order]).withColumn("rank", F.col("_before") + 1) if wanted else rows.limit(0)
    result = ranked.unionByName(rows.where(~drawn), allowMissingColumns=True)
    rank = F.col("rank") if wanted else F.lit(None)
    return result.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", rank.cast("long").alias("rank"))


def last_drawn(rows: DataFrame, order: Column, wanted: int) -> Column:
    """The ``wanted``-th smallest value of ``order`` among ``rows``, as a literal.

    ``order`` is a struct of ``score`` (negated), ``id`` and ``row``. A quantile
    sketch of the scores brackets the cutoff. Exact counts above and inside the
    bracket prove it right or widen it, and only the rows inside are sorted.
    """
    share, slack = 1 - wanted / rows.count(), SLACK
    while True:
        low, high = rows.approxQuantile("score", [max(share - slack, 0.0), min(share + slack, 1.0)], min(slack / 2, 1.0))
        inside = F.col("score").between(low, high)
        above, within = rows.agg(F.count_if(F.col("score") > high), F.count_if(inside)).first()
        if above < wanted <= above + within:
            break
        slack *= 4
    last = running_total(rows.where(inside), [order]).where(F.col("_before") == wanted - above - 1).first()
    id_type = rows.schema["id"].dataType
    return F.struct(F.lit(-last["score"]).alias("score"), F.lit(last["id"]).cast(id_type).alias("id"), F.lit(last["row"]).alias("row"))
