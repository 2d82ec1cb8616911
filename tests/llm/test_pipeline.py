"""A small corpus through all stages of the pipeline."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

WORDS = (
    "the of and to in is that for with as was on are by this be from at which have not river stone winter garden "
    "letter morning people water house market village bridge summer music paper window travel history teacher"
).split()


def prose(n, seed):
    draw = random.Random(seed)
    return " ".join(draw.choices(WORDS, k=n)) + "."


def test_stages_in_order(spark, tmp_path):
    shared = prose(300, 1)
    # The address is made up for the test.
    private = prose(60, 2) + " write to jo.doe7@example.org or call " + prose(60, 3)
    texts = [shared, shared, private, None, "", "### $$$ " * 90, *[prose(200 + 30 * i, 10 + i) for i in range(30)]]
    rows = [(i, text, "en", f"s{i % 2}", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")

    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        seen[name] = docs.collect()
        assert docs.columns == before or number == len(corpus_pipeline.STAGES) - 1

    clean = {0, 1, 2, *range(6, len(texts))}
    assert {r.doc_id for r in seen["quality rules"]} == clean
    assert sorted(r.doc_id for r in seen["near-duplicates"]) == sorted(clean - {1})
    masked = {r.doc_id: r for r in seen["personal data"]}
    assert masked[2].text == private.replace("jo.doe7@example.org", "<email>") and masked[2].n_chars == len(masked[2].text)
    assert all(masked[i].text == texts[i] for i in masked if i != 2)
    assert {r.doc_id for r in seen["source mix"]} <= masked.keys()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = sum(len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for r in seen["source mix"])
    assert sum(r.length for r in seen["packing"]) == tokens
    whole = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.piece, r.length) for r in whole) == sorted((r.doc_id, r.piece, r.length) for r in seen["packing"])
