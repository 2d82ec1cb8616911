"""How the tokens of two tokenizers cover the same bytes.

Two tokens are linked wherever their bytes overlap. How often a pair of tokens
is linked in all texts comes from inverted bitmaps. For each pair and block of
documents, one bitmap holds the documents that link it at all; for those that
link it again, further bitmaps hold the binary digits of how many times more.
Their bits are counted for the totals, and going through the same bitmaps hands
the totals back to the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.packing import _encoding as byte_level_encoding
from storelens.sources.sinks import fresh_run_dir

#: Documents of a block are numbered in so many bits; a block ends early once it has so many links.
SLOT_BITS, BLOCK_LINKS = 12, 1 << 22
#: Bytes of a bitmap in full; a shorter one lists its documents in two bytes each.
FULL = (1 << SLOT_BITS) // 8

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
#: A row for each document, without ``pair``, and for each bitmap, without ``slot``; ``plane`` 0 has all documents of a pair.
BLOCK_ROWS = {
    "block": "long", "slot": "int", **dict.fromkeys(COUNTS, "long"), "groups": "string",
    "pair": "long", "plane": "int", "n_documents": "long", "bitmap": "binary",
}
ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


class Vocabularies(NamedTuple):
    """The tokens of both tokenizers by id, their lengths, and how their ids are listed in a group."""

    a: list[bytes]
    b: list[bytes]
    lengths_a: np.ndarray
    lengths_b: np.ndarray
    listed: list[str]


class Aligned(NamedTuple):
    """``counts`` in the order of :data:`COUNTS`, the pair of token ids of every link as one number, and the groups."""

    counts: tuple[int, ...]
    pairs: np.ndarray
    groups: str


NOTHING = Aligned((0, 0, 0, 0), np.empty(0, np.int64), "")


def align_tokens(
    docs: DataFrame,
    ranks_path: str,
    pieces_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_groups: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """How each text's tokens under a byte-level vocabulary (A) and a sentence-piece model (B) line up.

    Both files must be readable by every executor. A space is put before each
    text, as the model does itself. Returns per document: the id; ``n_a`` and
    ``n_b`` tokens; ``n_groups``, the smallest runs of tokens that cover the same
    bytes in both; ``n_links``, pairs of tokens with bytes in common; ``groups``,
    the ids as ``a1,a2|b1;a3|b2``, passed through ``keep_groups`` before anything
    is stored; ``n_best``, links whose pair is linked at least as often in all
    texts as any other with the same B token; and ``count_sum``, that number of
    each link, added up.

    Null and empty texts, and those that a tokenizer does not give back byte by
    byte, have zeros and empty groups. Null ids and repeated rows are kept, other
    columns ignored; no documents, no rows.
    """
    rows = link_blocks(docs, ranks_path, pieces_path, id_col, text_col, keep_groups)
    bitmaps = rows.where(F.col("pair").isNotNull()).withColumn("links", F.expr("shiftleft(1L, greatest(plane - 1, 0))"))
    totals = pair_totals(bitmaps).withColumn("b", F.col("pair") % len(_vocabularies(ranks_path, pieces_path).b))
    best = totals.groupBy("b").agg(F.max("n_links").alias("best"))
    # one row for each token of B, so never more than its vocabulary has
    totals = totals.join(F.broadcast(best), "b").select("pair", "n_links", (F.col("n_links") == F.col("best")).alias("is_best"))
    returned = bitmaps.join(totals, "pair").select(
        F.col("block").alias("to"), "bitmap", (F.col("links") * F.col("is_best").cast("long")).alias("n_best"), (F.col("links") * totals["n_links"]).alias("count_sum")
    )
    found = rows.where(F.col("pair").isNull()).select("block", "slot", "id", *COUNTS, "groups")
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in found.schema[2:]]
    scored = found.groupBy("block").cogroup(returned.groupBy("to"))
    return scored.applyInArrow(_with_totals, ", ".join([*fields, "n_best long", "count_sum long"])).withColumnRenamed("id", id_col)


def link_blocks(
    docs: DataFrame, ranks_path: str, pieces_path: str, id_col: str, text_col: str, keep_groups: Callable[[Column], Column]
) -> DataFrame:
    """The aligned documents and their inverted bitmaps as :data:`BLOCK_ROWS`, kept in the shared folder."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, keys, n_links = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = align(text.as_py(), ranks_path, pieces_path)
                keys.append(found.pairs << SLOT_BITS | len(rows))
                rows.append((id_, *found.counts, found.groups))
                n_links += len(found.pairs)
                if len(rows) == 1 << SLOT_BITS or n_links >= BLOCK_LINKS:
                    yield from _block(number, rows, np.concatenate(keys), batch.column(0).type)
                    number, rows, keys, n_links = number + 1, [], [], 0
        if rows:
            yield from _block(number, rows, np.concatenate(keys), batch.column(0).type)

    out = fresh_run_dir(docs.sparkSession, "token-links")
    types = {"id": docs.schema[id_col].dataType.simpleString(), **BLOCK_ROWS}
    schema = ", ".join(f"{name} {type_}" for name, type_ in types.items())
    rows = docs.select(docs[id_col], docs[text_col].cast("binary")).mapInArrow(blocks, schema)
    rows.withColumn("groups", keep_groups(F.col("groups"))).write.parquet(out)
    return docs.sparkSession.read.parquet(out)


def pair_totals(bitmaps: DataFrame) -> DataFrame:
    """How many documents link each ``pair``, and how often they do in all.

    ``links`` is how many links each document of a bitmap stands for.
    """
    documents = F.when(F.col("plane") == 0, F.col("n_documents"))
    return bitmaps.groupBy("pair").agg(F.sum(documents).alias("n_documents"), F.sum(F.col("links") * F.col("n_documents")).alias("n_links"))


def align(text: bytes | None, ranks_path: str, pieces_path: str) -> Aligned:
    """The tokens of one UTF-8 text side by side."""
    if not text:
        return NOTHING
    both, plain = _vocabularies(ranks_path, pieces_path), text.decode("utf-8", "replace")
    a = byte_level_encoding(ranks_path).encode_to_numpy(" " + plain, disallowed_special=()).astype(np.int64)
    b = np.array(_pieces(pieces_path).encode(plain), np.int64)
    if any(b"".join(map(tokens.__getitem__, ids.tolist())) != b" " + text for tokens, ids in ((both.a, a), (both.b, b))):
        return NOTHING
    ends_a, ends_b = np.cumsum(both.lengths_a[a]), np.cumsum(both.lengths_b[b])
    # one token of each side covers the bytes between two neighbouring ends, and no other such stretch has the same two
    ends = np.union1d(ends_a, ends_b)
    pairs = a[np.searchsorted(ends_a, ends)] * len(both.b) + b[np.searchsorted(ends_b, ends)]
    shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
    groups = _listed(a, b, np.searchsorted(ends_a, shared), np.searchsorted(ends_b, shared), both)
    return Aligned((len(a), len(b), len(shared), len(pairs)), pairs, groups)


def _listed(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, both: Vocabularies) -> str:
    """All groups as text; ``last_a`` and ``last_b`` are the places of their last tokens."""
    a, b = 2 * a, 2 * (b + len(both.a))
    a[last_a] += 1
    b[last_b] += 1
    sizes = np.column_stack([np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)]).ravel()
    is_a = np.repeat(np.tile([True, False], len(last_a)), sizes)
    order = np.empty(len(is_a), np.int64)
    order[is_a], order[~is_a] = a, b
    return "".join(map(both.listed.__getitem__, order.tolist()))[:-1]


def _block(number: int, rows: list[tuple], keys: np.ndarray, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """A block's documents, then its bitmaps; ``keys`` holds the pair and the document of every link."""
    ids, *counts, groups = zip(*rows, strict=True)
    documents = {"slot": range(len(rows)), "id": ids, **dict(zip(COUNTS, counts, strict=True)), "groups": groups}
    linked, times = np.unique(keys, return_counts=True)
    more = [linked[(times - 1) >> digit & 1 == 1] for digit in range(int(times.max(initial=1) - 1).bit_length())]
    bitmaps = [_bitmaps(plane, found) for plane, found in enumerate([linked, *more])]
    for columns in (documents, *bitmaps):
        size = len(next(iter(columns.values())))
        columns["block"] = pa.repeat(number, size)
        types = {"id": id_type, **{name: ARROW_TYPES[type_] for name, type_ in BLOCK_ROWS.items()}}
        arrays = [pa.array(columns[name], type_) if name in columns else pa.nulls(size, type_) for name, type_ in types.items()]
        yield pa.RecordBatch.from_arrays(arrays, names=list(types))


def _bitmaps(plane: int, linked: np.ndarray) -> dict:
    """A bitmap for each pair in ``linked``, which is in order."""
    pairs, slots = linked >> SLOT_BITS, (linked & (1 << SLOT_BITS) - 1).astype("<u2")
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    sizes = np.diff(starts, append=len(pairs))
    ends = (starts + sizes).tolist()
    bitmaps = [_compressed(slots[start:end]) for start, end in zip(starts.tolist(), ends, strict=True)]
    return {"pair": pairs[starts], "plane": pa.repeat(plane, len(starts)), "n_documents": sizes, "bitmap": bitmaps}


def _compressed(slots: np.ndarray) -> bytes:
    if slots.nbytes < FULL:
        return slots.tobytes()
    bits = np.zeros(8 * FULL, np.uint8)
    bits[slots] = 1
    return np.packbits(bits).tobytes()


def _slots(bitmaps: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The documents in all bitmaps, each with the number of its bitmap."""
    sizes = np.fromiter(map(len, bitmaps), np.int64, len(bitmaps))
    full = sizes == FULL
    bits = np.frombuffer(b"".join(b for b in bitmaps if len(b) == FULL), np.uint8).reshape(-1, FULL)
    listed = np.frombuffer(b"".join(b for b in bitmaps if len(b) < FULL), "<u2")
    row, slot = np.nonzero(np.unpackbits(bits, axis=1))
    return (
        np.concatenate([np.flatnonzero(full)[row], np.repeat(np.flatnonzero(~full), sizes[~full] // 2)]),
        np.concatenate([slot, listed]),
    )


def _with_totals(documents: pa.Table, returned: pa.Table) -> pa.Table:
    """A block's documents with what the bitmaps return to them."""
    bitmap, slot = _slots(returned["bitmap"].to_pylist())
    places = documents["slot"].to_numpy()
    for name in ("n_best", "count_sum"):
        sums = np.zeros(1 << SLOT_BITS, np.int64)
        np.add.at(sums, slot, returned[name].to_numpy()[bitmap])
        documents = documents.append_column(name, pa.array(sums[places]))
    return documents.drop_columns(["block", "slot"])


@cache
def _pieces(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


@cache
def _vocabularies(ranks_path: str, pieces_path: str) -> Vocabularies:
    ranks, pieces = byte_level_encoding(ranks_path), _pieces(pieces_path)
    a = [ranks.decode_single_token_bytes(id_) for id_ in range(ranks.n_vocab)]
    names = [pieces.id_to_piece(id_) for id_ in range(len(pieces))]
    b = [
        bytes([int(name[3:5], 16)]) if pieces.is_byte(id_) else name.replace("\u2581", " ").encode()
        for id_, name in enumerate(names)
    ]
    listed = [f"{id_}{mark}" for side, end in ((a, "|"), (b, ";")) for id_ in range(len(side)) for mark in (",", end)]
    return Vocabularies(a, b, np.array(list(map(len, a))), np.array(list(map(len, b))), listed)
