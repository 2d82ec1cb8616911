"""Rules that keep documents which read like running prose.

Two base rules look at length and repetition. The verdict on the rest is by
divergence: the shares of character classes and of common words are compared
with references by Jensen-Shannon distance. Character classes have a reference
for each kind of script; a text whose common words fit no listed language is
compared by its share of short words, which is much alike in all prose.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8

#: Marks that close or part sentences in several scripts.
MARKS = ".,;:!?\u3001\u3002\uff0c\uff1b\uff1a\uff01\uff1f\u060c\u061b\u061f\u0964"
#: Character classes: spaces, marks, capitals, digits, letters without case, anything else. The rest are small letters and accents.
CLASSES = (SPACE, f"[{MARKS}]", r"\p{Lu}", "[0-9]", r"\p{Lo}", rf"[^\p{{L}}\p{{M}}0-9{MARKS}\x20\x09-\x0D]")
#: Usual shares of the classes in prose, by kind of script.
SCRIPTS = {
    "cased": (0.160, 0.024, 0.020, 0.005, 0.0, 0.003),
    "caseless": (0.170, 0.022, 0.001, 0.005, 0.750, 0.003),
    "without spaces": (0.005, 0.095, 0.001, 0.007, 0.885, 0.005),
}
#: Words with up to so many characters, marks included, and their usual share in prose of any language.
SHORT_WORD, SHORT_WORDS = 3, 0.330
#: Languages written with spaces have fewer characters than this for each word.
LONGEST_MEAN_WORD = 14
#: The most common words of a language and their usual shares of running words.
COMMON_WORDS = {
    "en": {"the": 0.050, "of": 0.030, "and": 0.022, "to": 0.018, "a": 0.015, "in": 0.013, "is": 0.009, "that": 0.008},
    "de": {"der": 0.040, "die": 0.032, "und": 0.024, "in": 0.016, "den": 0.012, "von": 0.011, "zu": 0.010, "das": 0.009},
    "fr": {"de": 0.048, "la": 0.029, "le": 0.021, "et": 0.018, "les": 0.014, "des": 0.012, "en": 0.010, "un": 0.009},
    "es": {"de": 0.050, "la": 0.030, "que": 0.022, "el": 0.020, "en": 0.015, "y": 0.015, "los": 0.010, "se": 0.009},
}


def quality_rules(
    docs: DataFrame,
    text_col: str = "text",
    class_distance: float = 0.18,
    word_distance: float = 0.18,
    class_least_chars: int = 100,
    word_least_words: int = 200,
    into: str = "quality",
) -> DataFrame:
    """``docs`` with a struct column ``into`` of text statistics and verdicts.

    Its fields: ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in windows of eight that occur twice or more;
    ``class_distance`` and ``word_distance``, square roots of the Jensen-Shannon
    divergence (0 to 1) from prose in the nearest kind of script and from the
    nearest language, or else from the share of short words in prose;
    ``base_failed`` (under 20 words, or over 30 % of them in repeated windows) and
    ``kept``. A distance counts only from ``class_least_chars`` characters or
    ``word_least_words`` words on, as histograms of short texts scatter. Words say
    nothing about languages written without spaces.

    Null and empty texts have zeros throughout and fail. Each row is judged by
    itself, so order, repeats and other columns make no difference; a column
    already named ``into`` is replaced.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    counts = F.array(*[F.regexp_count(text, F.lit(c)) for c in (*CLASSES, SYMBOL)])
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    stats = _let(words, lambda w: _let(counts, lambda c: _statistics(text, w, c, word_distance)))

    def judge(s: Column) -> Column:
        base_failed = (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])
        near_classes = (s["n_chars"] < class_least_chars) | (s["class_distance"] <= class_distance)
        unspaced = s["n_chars"] >= LONGEST_MEAN_WORD * s["n_words"]
        near_words = (s["n_words"] < word_least_words) | unspaced | (s["word_distance"] <= word_distance)
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance"]
        kept = ~base_failed & near_classes & near_words
        return F.struct(*[s[n].alias(n) for n in names], base_failed.alias("base_failed"), kept.alias("kept"))

    # one expression, so that a filter on the verdict does not repeat the work for each field it looks at
    return docs.select(*[docs[c] for c in docs.columns if c != into], _let(stats, judge).alias(into))


def _statistics(text: Column, words: Column, counts: Column, near: float) -> Column:
    n_chars = F.length(text)
    n_words = F.size(words).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(WORD)))
    return F.struct(
        n_words.alias("n_words"),
        (n_chars - F.get(counts, F.lit(0))).cast("long").alias("word_chars"),
        F.get(counts, F.lit(len(CLASSES))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
        n_chars.alias("n_chars"),
        F.least(*[_distance(F.slice(counts, 1, len(CLASSES)), n_chars, usual) for usual in SCRIPTS.values()]).alias("class_distance"),
        _let(_language_distance(words), lambda d: F.when(d <= near, d).otherwise(F.least(d, _length_distance(words)))).alias("word_distance"),
    )


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that occur more than once."""

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        return F.transform(starts, lambda _, i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(found: Column) -> Column:
        places = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(places, lambda p: F.filter(p, lambda x, k: (x.h == F.get(p, k + 1).h) | (x.h == F.get(p, k - 1).h)))
        starts = F.sort_array(F.transform(twice, lambda x: x.i))
        # the last start has none after it, and least() passes over the null
        new = _let(starts, lambda p: F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.get(p, k + 1) - x)))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return _let(
        _let(hashes, windows),
        lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found)),
    )


def _language_distance(words: Column) -> Column:
    """Distance from the language whose common words the text matches best."""
    listed = sorted({word for reference in COMMON_WORDS.values() for word in reference})
    common = F.filter(words, lambda word: word.isin(listed))

    def nearest(found: Column) -> Column:
        return F.least(
            *[
                _distance(F.array(*[F.size(found) - F.size(F.array_remove(found, w)) for w in reference]), F.size(words), list(reference.values()))
                for reference in COMMON_WORDS.values()
            ]
        )

    return _let(common, nearest)


def _length_distance(words: Column) -> Column:
    """Distance of the share of short words from that in prose."""
    short = F.size(F.filter(words, lambda word: F.length(word) <= SHORT_WORD))
    return _distance(F.array(short), F.size(words), [SHORT_WORDS])


def _distance(counts: Column, total: Column, reference: Sequence[float]) -> Column:
    """Jensen-Shannon distance between the shares ``counts / total`` and ``reference``, each with its remainder."""
    places = range(len(reference))

    def divergence(shares: Column) -> Column:
        pairs = [(F.get(shares, F.lit(i)), q) for i, q in enumerate([*reference, 1 - sum(reference)])]
        terms = [F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0) + (q * F.log2(2 * q / (p + q)) if q else 0.0) for p, q in pairs]
        return F.sqrt(F.greatest(sum(terms[1:], terms[0]) / 2, F.lit(0.0)))

    def shares(c: Column) -> Column:
        each = [F.get(c, F.lit(i)) / F.greatest(total, F.lit(1)) for i in places]
        return F.array(*each, F.greatest(F.lit(1.0) - sum(each[1:], each[0]), F.lit(0.0)))

    return _let(_let(counts, shares), divergence)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
