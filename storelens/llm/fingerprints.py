"""SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

SEED = 42
#: Bits of every byte value, most significant first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
PLACES = np.arange(8, dtype=np.int16) * 256


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text as an unsigned integer.

    A-Z are lower-cased and words are cut at ASCII white space. Each shingle of
    ``shingle_words`` consecutive words, repeats included, votes with its XXH64
    hash; a bit is set if more than half the shingles set it. A text with fewer
    words is one shingle; a text without words (or null) gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    cuts = map(slice, starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digests = b"".join(map(xxhash.xxh64_digest, map(joined.__getitem__, cuts), repeat(SEED)))
    votes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    histogram = np.bincount((votes + PLACES).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits((2 * (histogram @ BITS) > len(votes)).ravel()).tobytes(), "big")


def simhash_column(text: Column, shingle_words: int) -> Column:
    """:func:`simhash` of a string column, as the signed long of the same bits."""

    def batch(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return F.pandas_udf(batch, LongType())(text)
