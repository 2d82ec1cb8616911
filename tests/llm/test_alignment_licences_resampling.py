"""Token alignment, licence scans and resampling against plain recomputations on small rows. All texts are made up for the tests."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from storelens.llm.alignment import align_tokens
from storelens.llm.licences import evaluate, licences, scan_licences
from storelens.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
TEXTS = [
    None, "", " \n\t ", "one", "The same words, again and again. " * 40, "The same words, again and again. " * 40,
    "unbelievable tokenization of Straßenbahnhaltestellen\n\n  und ähnliches 1234567", "日本語のテキスト 😀 é", "under▁score <s> <0x41> <|endoftext|>",
    "x" * 3000, "Released under the MIT License. GNU  general-public\nLICENSE; cc by cc by", "\x00\x01 mit license", "naïve ÀÉ words " * 9,
]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", -1) for i, t in enumerate(TEXTS)]
    rows += [rows[4], (None, TEXTS[6], None, None), *((100 + i, f"{'the model ' * (i % 7)}text {i} " * 12, None, i) for i in range(120))]
    return spark.createDataFrame(rows, "doc_id long, text string, pair string, rank int")


def test_alignment_matches_brute_force(docs):
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = {c: b for b, c in enumerate(byte_characters())}

    def expected(text):
        if not text:
            return None
        a = [(i, bytes(alphabet[c] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()) for i in b_side.encode(text) for p in [b_side.id_to_piece(i)]]
        if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            return None
        (spans_a, ends_a), (spans_b, ends_b) = spans(a), spans(b)
        groups, start = [], 0
        for end in sorted(ends_a & ends_b):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (spans_a, spans_b)))
            start = end
        links = [(i, j) for i, s, e in spans_a for j, t, f in spans_b if s < f and t < e] if len(text) < 1000 else overlaps(spans_a, spans_b)
        return len(a), len(b), links, groups

    rows = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in docs.collect())
    found = {id_: expected(text) for id_, text in texts.items()}
    total = Counter(link for r in rows if found[r.doc_id] for link in found[r.doc_id][2])
    best = {}
    for (_, b), n in total.items():
        best[b] = max(n, best.get(b, 0))
    assert found[8] is None and found[7] is not None
    for r in rows:
        if found[r.doc_id] is None:
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) == (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, links, groups = found[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (n_a, n_b, len(groups), len(links), ";".join(groups))
        assert r.count_sum == sum(total[link] for link in links) and r.n_best == sum(total[link] == best[link[1]] for link in links)
    assert align_tokens(docs.limit(0), os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")).count() == 0


def byte_characters():
    """The printable stand-in of each byte in a byte-level vocabulary: itself where printable, else the next free one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    characters = [chr(b) if b in shown else chr(next(rest)) for b in range(256)]
    assert set(characters) == set(ByteLevel_alphabet())
    return characters


def ByteLevel_alphabet():
    from tokenizers.pre_tokenizers import ByteLevel as Split

    return Split.alphabet()


def spans(tokens):
    found, at = [], 0
    for id_, token in tokens:
        found.append((id_, at, at + len(token)))
        at += len(token)
    return found, {end for _, _, end in found}


def overlaps(a, b):
    links, first = [], 0
    for i, s, e in a:
        while b[first][2] <= s:
            first += 1
        at = first
        while at < len(b) and b[at][1] < e:
            links.append((i, b[at][0]))
            at += 1
    return links


def test_licence_phrases_match_brute_force(docs):
    rows = scan_licences(docs, PHRASES, into="pair").collect()
    assert len(rows) == docs.count()
    for row in rows:
        words, r = WORD.findall(lower(row.text)), row["pair"]
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_phrases) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.phrase_labels == sorted({label for _, label in places}) and set(r.phrase_labels) <= set(r.labels) and 0 <= r.freedom <= 1


@pytest.mark.parametrize(
    ("expression", "labels", "freedom"),
    [
        ("mit", {"mit"}, 1.0),
        ("gpl-3.0-only or mit", {"gpl", "mit"}, 1.0),
        ("mit or apache-2.0 and gpl-2.0", {"gpl", "mit", "apache"}, 1.0),
        ("(mit or apache-2.0) and gpl-2.0", {"gpl", "mit", "apache"}, 0.3),
        ("gpl-2.0-only with classpath-exception-2.0 and mit", {"gpl", "mit"}, 0.6),
        ("((mit and (lgpl-2.1 or agpl-3.0", {"mit", "lgpl", "agpl"}, 0.6),
        ("mit) and gpl-3.0", {"mit"}, 1.0),
        ("bsd-3-clause and (", {"bsd"}, 1.0),
        ("licenseref-own and mit", {"other", "mit"}, 0.0),
    ],
)
def test_licence_expressions(expression, labels, freedom):
    found = evaluate(expression)
    assert (set(found.labels), found.freedom) == (labels, freedom)


def test_tags_and_notices_together():
    text = b'// SPDX-License-Identifier: (MIT OR GPL-2.0-only)\ncode\nLicense-Expression = "MPL-2.0"\nAll rights reserved'
    found = licences(text, tuple(PHRASES.items()))
    assert found["labels"] == ["gpl", "mit", "mpl", "reserved"] and found["freedom"] == 0 and found["n_phrases"] == 0
    assert evaluate("") is None and evaluate("and mit") is None and evaluate("((") is None
    assert evaluate("mit and " * 50000 + "gpl").freedom == 0.3 and evaluate("(" * 50000 + "mit").freedom == 1.0


@pytest.mark.parametrize(("percent", "longest"), [(10, 1), (55, 2), (100, 1), (0, 1)])
def test_resampling_matches_brute_force(spark, docs, percent, longest):
    target = spark.createDataFrame([("the model text",), (None,), ("naïve model model",)], "text string")

    def runs(text):
        words = WORD.findall(lower(text))
        return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)

    bucket = lambda run: zlib.crc32(run.encode()) % 500
    texts = [(r.doc_id, *runs(r.text)) for r in docs.collect()]
    source = Counter(bucket(run) for _, found, _ in texts for run in found)
    wanted = Counter(bucket(run) for r in target.collect() for run in runs(r.text)[0])
    in_source, in_target = source.total() + 500, wanted.total() + 500
    expected = []
    for id_, found, n_words in texts:
        gains = [math.floor(1000 * math.log((wanted[bucket(r)] + 1) * in_source / ((source[bucket(r)] + 1) * in_target))) for r in found]
        weight = sum(gains) // len(gains) if gains else 0
        noise = int(hashlib.sha256(f"7:{'' if id_ is None else id_}".encode()).hexdigest()[:8], 16)
        expected.append((id_, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))))
    able = sorted((row for row in expected if row[1] >= 20), key=lambda row: (-row[4], row[0] is not None, row[0]))
    rows = resample(docs, target, percent=percent, seed=7, longest=longest, buckets=500).collect()
    assert Counter(tuple(r)[:5] for r in rows) == Counter(expected)
    drawn = sorted((r.rank, *tuple(r)[:5]) for r in rows if r.rank is not None)
    assert drawn == [(i, *row) for i, row in enumerate(able[: len(able) * percent // 100], 1)]


def test_resampling_empty_tables(docs):
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0)).count() == docs.count()
