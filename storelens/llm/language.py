"""The language of web pages from several kinds of evidence.

A page's text, the language its markup declares and its host each speak for
some languages. Their likelihoods are combined by Bayes' rule; a host's prior is
smoothed towards that of its address suffix, and the suffix towards all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import stored

BUCKETS = 1 << 16
#: Markup; a script, style or comment that never ends hides the rest of the page.
HIDDEN = re.compile(r"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>|&\w+;")
DECLARED = re.compile(r"(?is)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]{2,3})")
#: The text's trigrams are far from independent, so together they count as no more than this many.
MOST_TRIGRAMS = 50
#: Hosts with more than one in so many pages; there cannot be more of them than this.
HOT_HOSTS = 1000


def trigrams(text: str) -> np.ndarray:
    """Hash buckets of all runs of three bytes, with A-Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8).astype(np.uint32)
    return ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> 16


def train_text_model(sample: DataFrame, languages: Sequence[str]) -> np.ndarray:
    """Log-probabilities of trigram buckets by language from a bounded table of ``text`` and ``lang``."""
    counts = np.full((len(languages), BUCKETS), 0.1)
    for row in sample.collect():
        if row["text"] and row["lang"] in languages:
            counts[languages.index(row["lang"])] += np.bincount(trigrams(row["text"]), minlength=BUCKETS)
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def language_sample(docs: DataFrame, languages: Sequence[str], per_language: int, id_col: str = "doc_id") -> DataFrame:
    """``text`` and ``lang`` of at most ``per_language`` documents in each language, the same ones every time."""
    picked = None
    for language in languages:
        ids = docs.where(F.col("lang") == language).select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(per_language)
        picked = ids if picked is None else picked.union(ids)
    return docs.select(id_col, "text", "lang").join(F.broadcast(picked.distinct()), id_col).select("text", "lang")


def page_languages(
    pages: DataFrame,
    model: np.ndarray,
    languages: Sequence[str],
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    host_pages: float = 5,
    suffix_pages: float = 20,
) -> DataFrame:
    """Each page's most likely language.

    Returns a row per page: the id, ``lang``, ``probability``, ``text_lang`` (by
    the text alone), ``declared`` and ``host``. ``host_pages`` and
    ``suffix_pages`` say how many pages the wider prior is worth against a host's
    or suffix's own. A page without text or address is judged by what is left; one
    without anything gets the most common language. Repeated rows stay repeated,
    and no pages give no rows.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            declared, texts = [], []
            for html in batch.pop("html"):
                lang = DECLARED.search(html or "")
                declared.append(lang[1].lower() if lang else None)
                found = trigrams(HIDDEN.sub(" ", html or ""))
                means = model[:, found].mean(axis=1) if len(found) else np.zeros(len(languages))
                texts.append((means * min(len(found), MOST_TRIGRAMS)).tolist())
            yield batch.assign(declared=declared, text=texts)

    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^(?s:.*?)://([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(F.struct(id_col).alias("id"), host.alias("host"), F.col(html_col).alias("html"))
    id_type = pages.schema[id_col].dataType.simpleString()
    seen = stored(
        rows.select("id.*", "host", "html")
        .toDF("id", "host", "html")
        .mapInPandas(read, f"id {id_type}, host string, declared string, text array<double>")
        .withColumn("suffix", F.substring_index("host", ".", -1))
    )
    # how often a declared language is right, from pages whose text speaks clearly
    trust = _declared_trust(seen, languages)
    evidence = _plus(F.col("text"), [_declared(language, trust) for language in languages])
    judged = seen.withColumn("evidence", evidence).withColumn("p", _normal(F.col("evidence")))

    sums = [F.sum(F.col("p")[i]).alias(f"s{i}") for i in range(len(languages))]
    by_host = stored(judged.groupBy("host", "suffix").agg(F.count("*").alias("n"), *sums))
    more = [F.sum(f"s{i}").alias(f"t{i}") for i in range(len(languages))]
    by_suffix = by_host.groupBy("suffix").agg(F.sum("n").alias("m"), *more)
    total = by_host.agg(F.sum("n"), *more).first()
    overall = [((total[i + 1] or 0) + 1) / ((total[0] or 0) + len(languages)) for i in range(len(languages))]
    wide = [(F.col(f"t{i}") + suffix_pages * p) / (F.col("m") + suffix_pages) for i, p in enumerate(overall)]
    own = [(F.col(f"s{i}") + host_pages * w) / (F.col("n") + host_pages) for i, w in enumerate(wide)]
    hot = F.col("n") * HOT_HOSTS > (total[0] or 0)
    priors = stored(by_host.join(by_suffix, "suffix").select("host", F.array(*own).alias("prior"), hot.alias("hot")))

    names = F.array(*[F.lit(language) for language in languages])
    final = F.zip_with("evidence", "prior", lambda e, p: e + F.log(p))
    best = lambda values: F.get(names, (F.array_position(values, F.array_max(values)) - 1).cast("int"))
    return (
        _with_prior(seen.withColumn("evidence", evidence), priors)
        .withColumn("p", _normal(final))
        .select(
            F.col("id").alias(id_col),
            best(F.col("p")).alias("lang"),
            F.array_max("p").alias("probability"),
            F.when(F.array_min("text") < 0, best(F.col("text"))).alias("text_lang"),
            "declared",
            "host",
        )
    )


def _with_prior(pages: DataFrame, priors: DataFrame) -> DataFrame:
    """Pages with the ``prior`` of their host; those of the few large hosts are not shuffled by host."""
    large = F.broadcast(priors.where("hot").drop("hot"))
    others = pages.join(large, "host", "left_anti").join(priors.where("not hot").drop("hot"), "host")
    return pages.join(large, "host").unionByName(others)


def _declared_trust(seen: DataFrame, languages: Sequence[str]) -> float:
    names = F.array(*[F.lit(language) for language in languages])
    clear = seen.where(F.col("declared").isin(list(languages)) & (F.array_max(_normal(F.col("text"))) > 0.99))
    right = F.get(names, (F.array_position("text", F.array_max("text")) - 1).cast("int")) == F.col("declared")
    row = clear.agg(F.count("*"), F.count_if(right)).first()
    return (row[1] + 1) / (row[0] + 2)


def _declared(language: str, trust: float) -> Column:
    """Log-likelihood of what the markup declares if the page is in ``language``."""
    return F.when(F.col("declared").isNull(), 0.0).otherwise(
        F.when(F.col("declared") == language, float(np.log(trust))).otherwise(float(np.log(1 - trust)))
    )


def _plus(values: Column, more: Sequence[Column]) -> Column:
    return F.zip_with(values, F.array(*more), lambda a, b: a + b)


def _normal(logs: Column) -> Column:
    """Probabilities that add up to 1 from logarithms of any size."""
    raised = F.transform(F.array(logs), lambda x: F.transform(x, lambda v: F.exp(v - F.array_max(x))))
    return F.get(F.transform(raised, lambda x: F.transform(x, lambda v: v / F.aggregate(x, F.lit(0.0), lambda a, b: a + b))), F.lit(0))
