"""The built-in labelled addresses teach a model that judges addresses it has not seen."""

from pyspark.sql import functions as F

from storelens.llm.url_filter import example_urls, filter_urls


def test_held_out_addresses(spark):
    rows = example_urls(spark).withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(4)))
    right = 0
    for fold in range(4):
        unseen = rows.where(F.col("fold") == fold).withColumnRenamed("url", "page_id").withColumn("url", F.col("page_id"))
        judged = filter_urls(unseen, [], labelled=rows.where(F.col("fold") != fold)).select("page_id", "verdict")
        blocked = {r.page_id: bool(r.blocked) for r in unseen.collect()}
        right += sum((r.verdict == "block") == blocked[r.page_id] for r in judged.collect())
    assert right / rows.count() >= 0.75
