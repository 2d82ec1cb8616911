"""Tokenised documents packed into training sequences of a fixed length.

Packing follows minimum bin slack: each sequence starts with the longest piece
left, and an exact subset sum over the lengths at hand fills the rest of it as
far as any combination can.
"""

from __future__ import annotations

import base64
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens that a task gathers before it packs, and keeps to combine with later pieces.
POOL_TOKENS, KEPT_TOKENS = 4 << 20, 1 << 20


def token_pieces(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", longest: int = 2048, end_id: int = 0
) -> DataFrame:
    """Documents as pieces of at most ``longest`` token ids.

    ``ranks_path`` is a byte-level vocabulary as base64 tokens with their ranks,
    readable by every executor. Each document's ids are followed by ``end_id``.
    Only documents beyond ``longest`` are cut; their first piece takes the odd
    remainder, so that all others are full. Returns per piece: the id, ``piece``
    (from 0), ``start`` (ids before it), ``length`` and ``ids`` (little-endian
    unsigned 32-bit). Null and empty texts are one piece of the end id alone;
    null ids stay null and repeated rows stay repeated.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_path)
        for batch in batches:
            rows, numbers, starts, lengths, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = encoding.encode_to_numpy(text.as_py() or "", disallowed_special=())
                tokens = np.append(tokens, end_id).astype("<u4")
                first = (len(tokens) - 1) % longest + 1
                for number, end in enumerate(range(first, len(tokens) + 1, longest)):
                    start = 0 if number == 0 else end - longest
                    rows.append(row)
                    numbers.append(number)
                    starts.append(start)
                    lengths.append(end - start)
                    ids.append(tokens[start:end].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(numbers, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=schema.names,
            )

    schema = StructType(
        [
            StructField(id_col, docs.schema[id_col].dataType),
            StructField("piece", IntegerType()),
            StructField("start", LongType()),
            StructField("length", LongType()),
            StructField("ids", BinaryType()),
        ]
    )
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def pack(pieces: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of ``sequence_length`` tokens.

    ``pieces`` has a ``length`` of 1 to ``sequence_length`` in each row; other
    columns are carried along. Every partition packs its own pieces, so nothing
    is shuffled and at most the last sequences of a partition stay partly empty:
    give it partitions of many sequences each. Places in a sequence are gapless
    from 0. Ids are unique, not consecutive. No pieces, no rows.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        pool: list[pa.RecordBatch] = []
        tokens = 0
        for batch in batches:
            pool.append(batch)
            tokens += int(np.sum(batch.column(at).to_numpy()))
            if tokens >= POOL_TOKENS:
                packed, rest, number = _packed(pa.Table.from_batches(pool), at, sequence_length, KEPT_TOKENS, number)
                yield from packed
                pool = rest.to_batches()
                tokens = int(np.sum(rest.column(at).to_numpy()))
        if pool:
            yield from _packed(pa.Table.from_batches(pool), at, sequence_length, 0, number)[0]

    at = pieces.columns.index("length")
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return pieces.mapInArrow(place, schema)


def _packed(
    pool: pa.Table, at: int, room: int, keep: int, number: int
) -> tuple[list[pa.RecordBatch], pa.Table, int]:
    """Rows placed in sequences numbered from ``number``, the rows of about ``keep`` tokens left over, the next number."""
    lengths = pool.column(at).to_numpy()
    rows, sequences, offsets = [], [], []
    for sequence in fill_sequences(lengths, room, keep):
        offset = 0
        for row in sequence:
            rows.append(row)
            sequences.append(number)
            offsets.append(offset)
            offset += int(lengths[row])
        number += 1
    left = np.ones(len(lengths), bool)
    left[rows] = False
    packed = pool.take(pa.array(rows, pa.int64()))
    packed = packed.append_column("sequence_id", pa.array(sequences, pa.int64())).append_column("offset", pa.array(offsets, pa.int64()))
    return packed.to_batches(max_chunksize=4096), pool.filter(pa.array(left)), number


def fill_sequences(lengths: np.ndarray, room: int, keep: int = 0) -> Iterator[list[int]]:
    """Rows of ``lengths`` that share a sequence, one sequence after another, until at most ``keep`` tokens are left."""
    by_length: dict[int, list[int]] = {}
    for row, length in enumerate(lengths.tolist()):
        by_length.setdefault(length, []).append(row)
    present, left = sorted(by_length), int(np.sum(lengths))
    while present and left > keep:
        longest = present[-1]
        counts = {longest: len(by_length[longest]) - 1}
        sequence = []
        for length in [longest, *fullest(present, by_length, room - longest, counts)]:
            sequence.append(by_length[length].pop())
            left -= length
            if not by_length[length]:
                del present[bisect_left(present, length)]
        yield sequence


def fullest(present: list[int], by_length: dict[int, list[int]], room: int, counts: dict[int, int]) -> list[int]:
    """The lengths whose sum comes closest to ``room`` without exceeding it.

    ``present`` holds the lengths in ascending order, ``by_length`` the rows of
    each and ``counts`` the number still free where that is fewer. Bit ``n`` of
    ``sums`` is set if some combination adds up to ``n``.
    """
    sums, within, steps = 1, (2 << room) - 1, []
    for length in reversed(present[: bisect_right(present, room)]):
        for _ in range(min(counts.get(length, len(by_length[length])), room // length)):
            grown = sums | sums << length & within
            if grown == sums:
                break
            steps.append((length, sums))
            sums = grown
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


@cache
def _encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

