"""Text operators against plain recomputations on small rows. All texts are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from storelens.llm.mixing import mixed, plan_mix
from storelens.llm.near_duplicates import near_duplicates, neighbourhoods, one_of_each
from storelens.llm.packing import pack, token_pieces
from storelens.llm.personal_data import find_personal_data, fixed_spans, learn_patterns, masked
from storelens.llm.quality_model import train
from storelens.llm.quality_rules import quality_rules
from storelens.llm.repeats import remove_repeats, repeated_starts

WORDS = [a + b for a in ("be", "ca", "do", "fi", "gu", "ha", "lo") for b in ("ra", "ne", "tis", "mo", "lund", "pe")]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose(60, 1)
    texts = [
        None, "", " \n\t", "one", shared, shared, prose(300, 2), prose(300, 2) + " end", "lead " + shared + " tail " + prose(50, 3),
        "echo " * 400, "é" * 500, "na\nna\n\n na\nna", prose(5000, 4), shared.upper(), "###" * 200,
    ]
    rows = [(i, t, "s1" if i % 3 else None, "clash") for i, t in enumerate(texts)]
    rows += [rows[4], (None, shared, "s2", None), (7, prose(80, 9), "s2", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string")


def test_repeats_match_brute_force(docs):
    length = 64
    found = [(r.text, r.repeats) for r in remove_repeats(docs, length=length, keep_first=False).collect()]
    texts = [(t or "").encode() for t, _ in found]
    windows = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    assert len(found) == docs.count()
    for text, (_, repeats) in zip(texts, found, strict=True):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if windows[text[i : i + length]] > 1:
                gone[i : i + length] = True
        assert bytes(repeats.kept) == bytes(b for b, g in zip(text, gone, strict=True) if not g)
        assert sum(s.end - s.start for s in repeats.spans) == gone.sum()


def test_only_later_copies_go_when_the_first_is_kept():
    text = prose(40, 5).encode()
    first, second = repeated_starts([text, b"x" + text], 50, keep_first=True)
    assert not first.any() and second[1:].all() and not second[0]


def test_near_duplicates_match_brute_force(docs):
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    prints = sorted({r.fingerprint for r in rows})
    group = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    least = {}
    for r in rows:
        if r.doc_id is not None:
            least[group[r.fingerprint]] = min(r.doc_id, least.get(group[r.fingerprint], r.doc_id))
    assert all(r.component_id == least[group[r.fingerprint]] for r in rows)
    assert one_of_each(docs).count() == len(set(group.values()))


def test_crowded_anchors_are_split_without_losing_pairs(spark):
    prints = [0x1234567 ^ 1 << i ^ 1 << j for i in range(32, 60) for j in range(i)]
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    near = [set(r.near) for r in neighbourhoods(rows, 4, block=64).collect()]
    assert max(map(len, near)) < 256 < len(prints)
    together = {p: set() for p in prints}
    for group in near:
        for p in group:
            together[p] |= group
    assert all(q in together[p] for p in prints for q in prints if (p ^ q).bit_count() <= 4)


def test_fingerprint_votes(spark):
    text = "A b\tc d e"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c d", b"b c d e")]
    row = near_duplicates(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.fingerprint & (2**64 - 1) == hashes[0] & hashes[1]


def test_quality_statistics(docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for row in quality_rules(docs, into="kept").collect():
        text, q = row.text or "", row["kept"]
        words = word.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if word.search(line)]
        assert q.n_words == len(words) and q.word_chars == sum(map(len, words)) and q.n_repeat_words == len(covered)
        assert q.n_dup_lines == len(lines) - len(set(lines)) and q.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert q.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (q.kept and q.base_failed)


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(20 + i % 30, i), "abc"[i % 3] if i % 7 else None) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = plan_mix(docs, {"a": 5, "b": 1, "c": 1, None: 1}).cache()
    sums = planned.groupBy("source").agg(
        F.sum(F.col("mix.size") * F.size("mix.shards")).alias("taken"), F.first("mix.target").alias("target"), F.first("mix.source_size").alias("size")
    )
    for row in sums.collect():
        assert abs(row.taken - row.target) <= 50 and row.target <= 3 * row["size"] + 1e-6
    again = plan_mix(docs.repartition(5), {"a": 5, "b": 1, "c": 1, None: 1})
    assert sorted(map(str, again.collect())) == sorted(map(str, planned.collect()))
    assert mixed(planned).count() == planned.agg(F.sum(F.size("mix.shards"))).first()[0]
    assert plan_mix(docs.limit(0), [1]).count() == 0


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = docs.select(F.monotonically_increasing_id().alias("doc_id"), "text")
    rows = pack(token_pieces(texts, os.path.join(folder, "byte_bpe_50k.tiktoken"), longest=256), 256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for r in texts.collect():
        pieces = sorted(by_doc[r.doc_id], key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        assert all(p.length == 256 for p in pieces[1:])
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256


def test_personal_data():
    text = "Mail a.b@mail.example.com or x@y, at 10.0.0.255 not 1.2.3.256; pay 4111 1111 1111 1111, call +1 (555) 010-9999."
    assert [(k, text[s:e]) for k, s, e in fixed_spans(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]


def test_patterns_find_unseen_identifiers(spark):
    rows = [(i, f"server 10.0.0.{i} is up") for i in range(30)] + [(90, "server node-77-a41 is up"), (91, None), (92, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    patterns = learn_patterns(docs)
    assert {p.pattern for p in patterns.where("trusted").collect()} == {"server"}
    spans = find_personal_data(docs, patterns, into="spans")
    found = {r.doc_id: r.m for r in spans.select("doc_id", masked(F.col("text"), F.col("spans")).alias("m")).collect()}
    assert found[90] == "server <learned> is up" and found[3] == "server <ip> is up" and found[91] is None and found[92] == ""


def test_rare_patterns_count_in_a_large_corpus(spark):
    parts = [(i, " ".join(f"part {i:03d}-{k:03d}" for k in range(500))) for i in range(20)]
    seeds = [(100 + i, f"gateway 10.0.0.{i} is up") for i in range(5)]
    unseen = "part 000-001, gateway node-77-a41 and 10.0.0.9 and gateway node-78-b52"
    docs = spark.createDataFrame([*parts, *seeds, (200, unseen), (None, unseen), (None, unseen)], "doc_id long, text string")
    rows = find_personal_data(docs, learn_patterns(docs)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        found = [(s.kind, row.text[s.start : s.end]) for s in row.personal_data]
        if row.text == unseen:
            assert found == [("learned", "node-77-a41"), ("ip", "10.0.0.9"), ("learned", "node-78-b52")]
        else:
            assert [kind for kind, _ in found] == ["ip"] * row.text.startswith("gateway")


def test_every_fixed_format_teaches_its_context(spark):
    letters = "abcdefgh"
    texts = [f"reach +1 (555) 010-99{i:02d} today" for i in range(8)] + [f"write {c}@mail.example.com today" for c in letters]
    texts += [f"charge {card} today" for card in ("4111 1111 1111 1111", "5500 0000 0000 0004", "3400 0000 0000 009")]
    unseen = "reach node-77-a41, write node-78-b52, charge node-79-c63, leave node-80-d74"
    docs = spark.createDataFrame(list(enumerate([*texts, unseen])), "doc_id long, text string")
    patterns = learn_patterns(docs)
    assert {p.pattern: p.support for p in patterns.where("trusted").collect()} == {"reach": 9, "write": 9, "charge": 4}
    spans = find_personal_data(docs, patterns).where(F.col("text") == unseen).first().personal_data
    assert [unseen[s.start : s.end] for s in spans] == ["node-77-a41", "node-78-b52", "node-79-c63"]


def test_quality_network_separates_held_out_texts():
    texts = [prose(40, i) if i % 2 else prose(40, i).upper() + "!!" for i in range(240)]
    network = train(texts[:160], [i % 2 for i in range(160)])
    right = [(network.score(t) >= 0.5) == bool(i % 2) for i, t in enumerate(texts[160:], 160)]
    assert np.mean(right) > 0.95 and 0 <= network.score(None) <= 1
