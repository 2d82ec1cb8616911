"""Prose in many languages against junk, long digits and odd column names. All texts are made up for the tests."""

import random
import time

import pytest

from storelens.llm.near_duplicates import one_of_each
from storelens.llm.personal_data import candidates, find_personal_data, fixed_spans, learn_patterns
from storelens.llm.quality_rules import SCRIPTS, quality_rules
from storelens.llm.repeats import remove_repeats

#: Frequent and other words of languages that the rules have no word list for.
LANGUAGES = {
    "Polish": ("w i na z do nie to się że o jak po co tak za od jest był ale", "człowiek drogi mieszkanie powiedział miasto rozmowa wieczorem szkoła pracować książka ogród pociąg zawsze właśnie okno"),
    "Italian": ("di che e la il un a per in non è si con le da una i ma", "giorno città lavorare finestra sempre strada persona raccontare famiglia mattina libro vecchio giardino parlava treno"),
    "Russian": ("и в не на я что он с как это по но из у за так же от", "человек дорога сказал город вечером всегда школа книга работать окно старый поезд разговор утром сад"),
    "Hebrew": ("של את על לא הוא זה עם כי גם היא או כל אל מה יש", "ילדים ספרים עבודה משפחה רכבת חלונות בוקר עירוני סיפורים תמיד גינות ישנים דרכים"),
}


def prose(frequent, other, seed, n=400):
    rng, frequent, other = random.Random(seed), frequent.split(), other.split()
    words = [rng.choice(frequent if rng.random() < 0.42 else other) for _ in range(n)]
    for i in range(0, n, 11):
        words[i] = words[i].capitalize()
        words[i - 1] += rng.choice(".,")
    return " ".join(words)


def test_prose_is_kept_in_any_language_and_junk_is_not(spark):
    rng = random.Random(5)
    kept = [(name, prose(*words, seed=len(name))) for name, words in LANGUAGES.items()]
    signs = [chr(c) for c in range(0x4E00, 0x4F00)]
    sentences = ["".join(rng.choices(signs, k=rng.randrange(6, 14))) + rng.choice("，。") for _ in range(300)]
    kept.append(("Chinese", "\n".join("".join(sentences[i : i + 10]) for i in range(0, 300, 10))))
    junk = [
        ("keywords", " ".join(rng.choice("casino wholesale discount insurance mortgage pharmacy refinancing download".split()) + str(rng.randrange(9)) * (i % 3 == 0) for i in range(400))),
        ("symbols", " ".join("".join(rng.choices("<>|$%&#*=/_-+", k=5)) for _ in range(400))),
        ("numbers", " ".join(str(rng.randrange(10**5)) for _ in range(400))),
        ("capitals", prose(*LANGUAGES["Italian"], seed=8).upper()),
    ]
    rows = quality_rules(spark.createDataFrame([*kept, *junk], "name string, text string")).collect()
    verdicts = {r.name: r.quality.kept for r in rows}
    assert verdicts == {**{name: True for name, _ in kept}, **{name: False for name, _ in junk}}, [(r.name, r.quality) for r in rows]


def test_class_distance_matches_plain_recomputation(spark):
    import math
    import re

    texts = ["Hello, World 42! " * 9, "слова и ещё слова. " * 9, "漢字、漢字。" * 20, "x" * 150, "## $$ 11 " * 20]
    classes = [r"[ \t-\r]", "[.,;:!?、。，；：！？،؛؟।]", None, "[0-9]", None, None]
    for row in quality_rules(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        import unicodedata

        kinds = [0] * 7
        for c in row.text:
            kind = unicodedata.category(c)
            hit = [bool(p and re.match(p, c)) for p in classes]
            hit[2], hit[4] = kind == "Lu", kind == "Lo"
            hit[5] = not any(hit) and kind[0] not in "LM"
            kinds[hit.index(True) if any(hit) else 6] += 1
        p = [k / len(row.text) for k in kinds]

        def distance(q):
            q = [*q, 1 - sum(q)]
            half = lambda a, b: sum(x * math.log2(2 * x / (x + y)) for x, y in zip(a, b, strict=True) if x > 0)
            return math.sqrt(max(half(p, q) + half(q, p), 0) / 2)

        assert row.quality.class_distance == pytest.approx(min(map(distance, SCRIPTS.values())), abs=1e-6)


def test_long_digits_and_many_spans_take_linear_time():
    zeros = "0" * 5000
    assert fixed_spans(f"{zeros}1.2.3.{zeros}4") == [("ip", 0, 10007)]
    start = time.process_time()
    assert fixed_spans("1" * 10**6) == []
    log = "\n".join(f"host-{i:06d} 10.0.{i % 256}.7 up" for i in range(100_000))
    spans = fixed_spans(log)
    assert len(spans) == 100_000 and sum(1 for _ in candidates(log, spans)) == 99_999
    assert time.process_time() - start < 30


def test_columns_of_any_name_come_through(spark):
    names = ["_key", "_a", "_b", "a", "b", "_row", "_text", "_spans", "key", "fingerprint", "_direct", "_learned"]
    text = "server 10.0.0.1 is up and server node-77-a41 is up as well, all of it today " * 8
    docs = spark.createDataFrame([(i, text, *names) for i in range(3)], ["doc_id", "text", *names])
    for out in (remove_repeats(docs, length=64), find_personal_data(docs, learn_patterns(docs)), one_of_each(docs)):
        assert out.columns[: len(docs.columns)] == docs.columns
        assert [tuple(r)[2 : len(docs.columns)] for r in out.collect()] == [tuple(names)] * out.count()
