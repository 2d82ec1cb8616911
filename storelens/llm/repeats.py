"""Long passages that occur more than once in a corpus, found with suffix arrays.

One suffix array over everything would not fit a machine, and need not: every
window of ``length`` bytes is named by the smallest hash of the short strings in
it, so equal windows get the same name wherever they stand. Windows in a row
with the same name are a run. Runs whose name occurs once are unique. The text
of the others is dealt by name, and each task sorts the suffixes of its share:
the previous and next smaller positions in suffix order give the longest earlier
match of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import row_key, stored, whole_row

#: Windows in a run and windows looked at together, at most.
LONGEST_RUN, SLICE = 4096, 1 << 20
#: Bytes of text in a task's suffix array as a rule, and of one name's runs at most.
TASK_BYTES, NAME_BYTES = 1 << 20, 4 << 20
RUN = "name long, print long, start long, windows long, dense boolean"


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, keep_first: bool = True, into: str = "repeats"
) -> DataFrame:
    """``docs`` with a struct column ``into``: the ``spans`` to remove and the bytes ``kept``.

    A span covers whole windows of ``length`` UTF-8 bytes that also start
    elsewhere, in the same document or another; windows may overlap but never
    cross documents. With ``keep_first``, the first of equal windows stays, by id
    (null first) and position; else all go. ``spans`` has ``start`` and ``end`` in
    bytes, in order and apart from each other. ``kept`` can break a character in
    two, so it is binary.

    Null and empty texts have no spans and keep nothing. Of equal rows with
    ``keep_first``, none can be told to be the first, so all keep what one would.
    A column already named ``into`` is replaced.
    """
    id_, text = docs[id_col], docs[text_col]
    rows = docs.select(row_key(id_, text).alias("key"), id_.alias("id"), text.alias("text")).where(F.octet_length("text") >= length)
    runs = rows.mapInArrow(_runs(length), f"a long, b long, id {docs.schema[id_col].dataType.simpleString()}, {RUN}")
    names = runs.groupBy("name").agg(
        F.count("*").alias("n"), (F.min("print") != F.max("print")).alias("mixed"), F.max("dense").alias("dense")
    )
    names = stored(names.where((F.col("n") > 1) | F.col("dense")).select("name", (F.col("mixed") | F.col("dense")).alias("mixed")))
    runs = stored(runs.drop("dense").join(names, "name"))

    first = F.struct("id", "a", "b", "start")
    kinds = stored(runs.groupBy("name", "print", "mixed", "windows").agg(F.count("*").alias("n"), F.min(first).alias("first")))
    found = stored(_repeated_windows(rows, kinds.where("mixed"), length, keep_first))
    whole = (F.col("n") > 1) & (first != F.col("first")) if keep_first else F.col("n") > 1
    all_windows = F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("windows").alias("to")))
    places = stored(kinds.join(found, ["name", "print", "windows"], "left").select("name", "print", "windows", "n", "first", "found"))
    spans = (
        runs.join(places, ["name", "print", "windows"])
        .select("a", "b", "start", F.when(whole, all_windows).otherwise(F.col("found")).alias("found"))
        .where(F.size("found") > 0)
        .select("a", "b", F.transform("found", lambda s: F.struct((s["from"] + F.col("start")).alias("start"), (s["to"] + F.col("start") + length - 1).alias("end"))).alias("spans"))
        .groupBy("a", "b")
        .agg(F.flatten(F.collect_list("spans")).alias("_spans"))
    )
    key = row_key(id_, text)
    keyed = docs.select(whole_row(docs, into), text.alias("_text"), key["a"].alias("a"), key["b"].alias("b"))
    data = F.coalesce(F.col("_text"), F.lit("")).cast("binary")
    return keyed.join(spans, ["a", "b"], "left").select("_row.*", _cut(data, F.col("_spans")).alias(into))


def _runs(length: int):
    """The runs of each document's windows: name, a print of the text they cover, place and number of windows.

    A run is dense if the string that names it occurs in it more than once, as it
    may then repeat within itself.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text")):
                data = text.as_py().encode("utf-8", "replace")
                for run in window_runs(data, length):
                    rows.append(row)
                    found.append(run)
            at = pa.array(rows, pa.int64())
            key = batch.column("key")
            columns = [key.field(0).take(at), key.field(1).take(at), batch.column("id").take(at)]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_())
            columns += [pa.array([run[i] for run in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "id", "name", "print", "start", "windows", "dense"])

    return find


def window_runs(data: bytes, length: int) -> Iterator[tuple[int, int, int, int, bool]]:
    """(name, print, start, windows, dense) of each run in one text.

    Names come from strings of about a third of a window. Shorter ones would make
    fewer runs, but also give a name in common to texts that share only phrases.
    """
    gram = 16
    while 6 * gram <= length:
        gram *= 2
    wide = length - gram + 1
    for offset in range(0, len(data) - length + 1, SLICE):
        part = np.frombuffer(data[offset : offset + SLICE + length - 1], np.uint8).astype(np.uint64)
        hashes = gram_hashes(part, gram)
        names, width = hashes, 1
        while 2 * width <= wide:
            names, width = np.minimum(names[:-width], names[width:]), 2 * width
        if width < wide:
            names = np.minimum(names[: width - wide], names[wide - width :])
        cuts = np.flatnonzero(names[1:] != names[:-1]) + 1
        starts = np.unique(np.concatenate(([0], cuts, np.arange(0, len(names), LONGEST_RUN))))
        ends = np.append(starts[1:], len(names))
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            name = names[start]
            dense = int(np.count_nonzero(hashes[start : end + wide - 1] == name)) > 1
            text = data[offset + start : offset + end + length - 1]
            yield int(name.view(np.int64)), xxhash.xxh3_64_intdigest(text) - (1 << 63), offset + start, end - start, dense


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of each string of ``gram`` bytes, a power of two from 16 on."""
    hashes, width = data, 1
    while width < 8:
        hashes, width = hashes[:-width] | hashes[width:] << np.uint64(8 * width), 2 * width
    while width < gram:
        mixed = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        hashes, width = mixed[:-width] * np.uint64(0xBF58476D1CE4E5B9) + mixed[width:], 2 * width
    return hashes ^ hashes >> np.uint64(32)


def _repeated_windows(rows: DataFrame, kinds: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """For each kind of run, ``found``: the stretches of its windows that repeat in other runs or within it."""
    sizes = stored(kinds.groupBy("name").agg(F.sum(F.col("windows") + length).alias("bytes")))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    wanted = kinds.join(sizes, "name").select(
        F.col("first.a").alias("a"),
        F.col("first.b").alias("b"),
        F.struct("name", "print", "windows", "first", (F.col("bytes") > NAME_BYTES).alias("many")).alias("run"),
    )
    texts = rows.select(F.col("key.a").alias("a"), F.col("key.b").alias("b"), F.col("text").cast("binary").alias("data")).dropDuplicates(["a", "b"])
    runs = stored(
        texts.join(wanted.groupBy("a", "b").agg(F.collect_list("run").alias("runs")), ["a", "b"])
        .select("data", F.explode("runs").alias("run"))
        .select("run.*", F.expr(f"substring(data, int(run.first.start) + 1, int(run.windows) + {length - 1})").alias("data"))
    )
    tasks = F.lit(total // TASK_BYTES + 1)
    few = (
        runs.where(~F.col("many"))
        .groupBy(F.pmod(F.xxhash64("name"), tasks).alias("task"))
        .applyInPandas(_sorted_suffixes(length, keep_first), "name long, print long, windows long, found array<struct<from:long,to:long>>")
    )
    return few.union(_by_window(runs.where("many"), length, keep_first))


def _sorted_suffixes(length: int, keep_first: bool):
    def find(runs: pd.DataFrame) -> pd.DataFrame:
        runs = runs.iloc[sorted(range(len(runs)), key=lambda i: _order(runs["first"].iloc[i]))]
        repeated = repeated_starts(runs["data"].tolist(), length, keep_first)
        found = [[{"from": s, "to": e} for s, e in stretches(flags)] for flags in repeated]
        return runs[["name", "print", "windows"]].assign(found=found)

    return find


def _order(first) -> tuple:
    values = first if isinstance(first, dict) else first.asDict()
    return (values["id"] is not None, values["id"] or 0, values["a"], values["b"], values["start"])


def repeated_starts(texts: list[bytes], length: int, keep_first: bool) -> list[np.ndarray]:
    """For each text, which of its windows of ``length`` bytes have an earlier match, or any if not ``keep_first``."""
    data = np.frombuffer(b"".join(texts) + bytes(length), np.uint8).astype(np.uint64)
    counts = [len(t) - length + 1 for t in texts]
    begins = np.cumsum([0, *map(len, texts)])[:-1]
    starts = np.concatenate([np.arange(b, b + n) for b, n in zip(begins, counts, strict=True)])
    ranks, width = data, 1
    while 2 * width <= length:
        # strings of up to four bytes are numbers that need no ranks
        pairs = ranks[:-width] << np.uint64(min(8 * width, 32)) | ranks[width:]
        ranks = pairs if width < 4 else np.unique(pairs, return_inverse=True)[1].astype(np.uint64)
        width *= 2
    suffixes = ranks[starts] << np.uint64(32) | ranks[starts + length - width]
    order = np.argsort(suffixes)
    joined = suffixes[order][1:] == suffixes[order][:-1]
    matched = np.empty(len(starts), bool)
    matched[order] = has_smaller_match(order, joined)
    if not keep_first:
        later = np.empty(len(starts), bool)
        later[order] = has_smaller_match(-order, joined)
        matched |= later
    return np.split(matched, np.cumsum(counts)[:-1])


def has_smaller_match(positions: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Whether the previous or next smaller position in suffix order shares its text.

    ``positions`` are in suffix order; ``joined`` says of each two neighbours
    whether their common prefix is long enough.
    """
    before = _previous_smaller(positions, joined)
    after = _previous_smaller(positions[::-1], joined[::-1])[::-1]
    return before | after


def _previous_smaller(positions: np.ndarray, joined: np.ndarray) -> np.ndarray:
    link, shares = np.arange(len(positions)) - 1, np.concatenate(([False], joined))
    while True:
        high = np.flatnonzero((link >= 0) & shares & (positions[link] > positions))
        if not len(high):
            return shares & (link >= 0)
        over = link[high]
        shares[high], link[high] = shares[high] & shares[over], link[over]


def stretches(flags: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _by_window(runs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same for names with very many runs, such as those in a line that many texts share.

    Their suffixes are dealt one by one, by a hash of their first ``length``
    bytes: those that share so much stand together in suffix order as well.
    """

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                data, count = bytes(row.data), int(row.windows)
                digests = b"".join(xxhash.xxh3_128_digest(data[i : i + length]) for i in range(count))
                both = np.frombuffer(digests, np.int64).reshape(-1, 2)
                yield pd.DataFrame(
                    {"name": row.name, "print": row.print, "windows": count, "at": np.arange(count), "h": both[:, 0], "g": both[:, 1]}
                )

    order = F.struct(F.struct("first.id", "first.a", "first.b").alias("doc"), "first.start")
    firsts = runs.select(F.col("name"), F.col("print"), "windows", order.alias("order"))
    each = runs.select("name", "print", "windows", "data").mapInPandas(
        windows, "name long, print long, windows long, at long, h long, g long"
    )
    each = stored(each)
    if keep_first:
        each = each.join(firsts, ["name", "print", "windows"])
        place = F.struct("order", "at")
    else:
        place = F.lit(0)
    same = stored(each.groupBy("h", "g").agg(F.count("*").alias("n"), F.min(place).alias("least")).where("n > 1"))
    repeated = each.join(same, ["h", "g"])
    if keep_first:
        repeated = repeated.where(place != F.col("least"))
    one = F.struct(F.col("at").alias("from"), (F.col("at") + 1).alias("to"))
    return repeated.groupBy("name", "print", "windows").agg(F.collect_list(one).alias("found"))


def _cut(data: Column, spans: Column) -> Column:
    """``spans`` in order with those that touch or overlap made one, and ``data`` without them."""

    def cut(values: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for value, spans_ in zip(values, found, strict=True):
            merged: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in (() if spans_ is None else spans_)):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            edges = [0, *(edge for span in merged for edge in span), len(value)]
            kept = b"".join(value[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append(([{"start": a, "end": b} for a, b in merged], kept))
        return pd.DataFrame(rows, columns=["spans", "kept"])

    return F.pandas_udf(cut, "spans array<struct<start:long,end:long>>, kept binary")(data, spans)
