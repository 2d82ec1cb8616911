"""Personal data in texts: fixed formats, and identifiers learned from their context.

Addresses and numbers in fixed formats are the seeds. The words before them
induce patterns; a graph of patterns and the identifiers found behind them is
scored in rounds, each side from the other. Patterns that mostly lead to
identifiers then find those that no fixed format describes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from storelens.llm.tables import row_key, stored, whole_row

KINDS = ("email", "ip", "card", "phone")
LEARNED = "learned"
LOCAL_PART = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")
#: A word, with the word or the ``name=`` before it, that holds a digit and could identify someone or something.
CANDIDATE = re.compile(r"(?:(?<!\S)|(?<=[=:\"']))[\w@.+-]*[0-9][\w@.+-]*")
LEAST_CANDIDATE = 6
BEFORE = re.compile(r"([^\W\d_]+)\W{0,4}$")
#: Context words are common if they stand before more than one in so many words.
COMMON = 1000

Span = tuple[str, int, int]
SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
)


def fixed_spans(text: str) -> list[Span]:
    """Data in the four fixed formats as (kind, start, end) in code points, kind by kind.

    Within a kind, matches are leftmost and don't overlap. Card numbers pass the
    Luhn check with 12 to 19 digits, phone numbers have 9 to 15 digits, and the
    parts of an IP address are at most 255.
    """
    found = list(_emails(text))
    for match in IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0]) if match.end() - match.start() <= 37 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum("0" <= c <= "9" for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return found


def _emails(text: str) -> Iterator[Span]:
    """Matches around each ``@``, which keeps long runs of letters without one from being searched again and again."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        match = DOMAIN.match(text, at + 1) if local else None
        free = match.end() if match else at + 1
        if match:
            yield "email", at - local, free
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def seeds(text: str, fixed: list[Span]) -> Iterator[tuple[str, int, int]]:
    """Data in fixed formats behind a word: the word in lower case, start, end. Of overlapping data only the first counts."""
    free = 0
    for _, start, end in sorted(fixed, key=lambda span: (span[1], -span[2])):
        before = _word_before(text, start) if start >= free else None
        free = max(free, end)
        if before:
            yield before, start, end


def candidates(text: str, fixed: list[Span]) -> Iterator[tuple[str, int, int]]:
    """Words with digits that no fixed format covers: the word before them in lower case, start, end."""
    covered, next_, reach = sorted((start, end) for _, start, end in fixed), 0, 0
    for match in CANDIDATE.finditer(text):
        start, end = match.start(), match.start() + len(match[0].rstrip(".-"))
        while next_ < len(covered) and covered[next_][0] < end:
            reach = max(reach, covered[next_][1])
            next_ += 1
        if end - start >= LEAST_CANDIDATE and reach <= start:
            before = _word_before(text, start)
            if before:
                yield before, start, end


def _word_before(text: str, start: int) -> str | None:
    before = BEFORE.search(text, max(0, start - 40), start)
    return before[1].lower() if before else None


def learn_patterns(
    docs: DataFrame, text_col: str = "text", rounds: int = 3, least_support: int = 2, confidence: float = 0.5
) -> DataFrame:
    """Context words with their ``support``, ``trust`` and whether they are ``trusted`` to lead to identifiers.

    An identifier in a fixed format counts 1; any other counts as much as the
    mean of its patterns, and a pattern as much as the mean of its identifiers
    and one more that counts 0. Patterns with that much ``confidence`` are
    trusted if they were seen ``least_support`` times, however large the corpus.
    Null texts and columns other than ``text_col`` are ignored; texts without
    digits give no patterns.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                if text and HINT.search(text):
                    fixed = fixed_spans(text)
                    found += [(word, text[start:end], True) for word, start, end in seeds(text, fixed)]
                    found += [(word, text[start:end], False) for word, start, end in candidates(text, fixed)]
            yield pd.DataFrame(found, columns=["pattern", "instance", "seed"])

    graph = stored(
        docs.select(F.col(text_col).alias("text"))
        .where(F.rlike("text", F.lit(HINT.pattern)))
        .mapInPandas(scan, "pattern string, instance string, seed boolean")
        .groupBy("pattern", "instance")
        .agg(F.max("seed").alias("seed"), F.count("*").alias("times"))
    )
    known = F.when(F.col("seed"), 1.0)
    instances = graph.select("*", F.coalesce(known, F.lit(0.0)).alias("score"))
    for turn in range(rounds):
        patterns = stored(
            instances.groupBy("pattern").agg(
                (F.sum(F.col("score") * F.col("times")) / (F.sum("times") + 1)).alias("trust"), F.sum("times").alias("support")
            )
        )
        if turn < rounds - 1:
            means = stored(graph.join(patterns, "pattern").groupBy("instance").agg(F.avg("trust").alias("mean")))
            instances = graph.join(means, "instance").withColumn("score", F.coalesce(known, F.col("mean")))
    trusted = (F.col("support") >= least_support) & (F.col("trust") >= confidence)
    return patterns.withColumn("trusted", trusted)


def find_personal_data(
    docs: DataFrame, patterns: DataFrame, id_col: str = "doc_id", text_col: str = "text", into: str = "personal_data"
) -> DataFrame:
    """``docs`` with all personal data of their texts in the column ``into``, as ``personal_spans`` returns it.

    ``patterns`` come from ``learn_patterns`` and may be any number. Those behind
    more than a thousandth of all words are fewer than a thousand and go to every
    task; words behind any other are joined to it, so no key of the join is hot.
    Null ids and repeated rows are kept, and null texts have no spans. A table
    without rows gives none; a column named ``into`` is replaced.
    """
    total = patterns.agg(F.sum("support")).first()[0] or 0
    common = {row["pattern"]: row["trusted"] for row in patterns.where(F.col("support") * COMMON > total).collect()}
    rare = patterns.where((F.col("support") * COMMON <= total) & F.col("trusted")).select("pattern")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for a, b, text in zip(batch["a"], batch["b"], batch["text"], strict=True):
                for word, start, end in candidates(text, fixed_spans(text)):
                    if word not in common:
                        found.append((a, b, word, start, end))
            yield pd.DataFrame(found, columns=["a", "b", "pattern", "start", "end"])

    key = row_key(F.col(id_col), F.col(text_col))
    learned = (
        docs.where(F.rlike(text_col, F.lit("[0-9]")))
        .select(key["a"].alias("a"), key["b"].alias("b"), F.col(text_col).alias("text"))
        .mapInPandas(scan, "a long, b long, pattern string, start long, end long")
        .join(rare, "pattern")
        .groupBy(F.struct("a", "b").alias("_key"))
        .agg(F.collect_set(F.struct(F.lit(LEARNED).alias("kind"), "start", "end")).alias("_learned"))
    )
    direct = personal_spans(F.col(text_col), {word: 1.0 for word, trusted in common.items() if trusted})
    by_start = lambda x, y: F.signum(x["start"] - y["start"]).cast("int")
    spans = F.when(F.isnull("_learned"), F.col("_direct")).otherwise(F.array_sort(F.concat("_direct", "_learned"), by_start))
    joined = docs.select(whole_row(docs, into), key.alias("_key"), direct.alias("_direct")).join(learned, "_key", "left")
    return joined.select("_row.*", spans.alias(into))


def personal_spans(text: Column, patterns: Mapping[str, float]) -> Column:
    """All personal data of a text as an array of ``kind``, ``start`` and ``end``, by start and then kind.

    Positions are code points, the end exclusive. Spans of kind ``learned`` come
    from ``patterns`` and never overlap the others. Null and empty texts have none.
    """
    rank = {kind: i for i, kind in enumerate((*KINDS, LEARNED))}

    def spans(value: str | None) -> list[dict]:
        if not value or not HINT.search(value):
            return []
        found = fixed_spans(value)
        if patterns:
            found += [(LEARNED, s, e) for word, s, e in candidates(value, found) if word in patterns]
        found.sort(key=lambda span: (span[1], rank[span[0]]))
        return [{"kind": kind, "start": start, "end": end} for kind, start, end in found]

    return F.pandas_udf(lambda texts: texts.map(spans, na_action=None), SPANS)(text)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""

    def step(done: Column, span: Column) -> Column:
        mark = F.when(span["start"] < done["at"], F.lit("")).otherwise(F.concat(F.lit("<"), span["kind"], F.lit(">")))
        between = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        return F.struct(F.concat(done["text"], between, mark).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    rest = lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))
