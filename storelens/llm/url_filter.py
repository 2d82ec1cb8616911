"""Page addresses allowed or blocked by rules and, where none fits, by a trained model.

The model is a logistic regression on hashed character n-grams of host and
path. It is trained from a small table of labelled addresses; training and
scoring are DataFrame operations.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Invented addresses to train from. Those to block sell, lure or track.
BLOCKED_EXAMPLES = """
    best-pills-online.test/buy-now www.discount-pharmacy.test/viagra/order rx-meds-cheap.test/cialis weightloss-miracle.test/offer
    www.slim-fast-pills.test/free-trial keto-burn.test/buy?aff=12 hair-regrowth.test/discount online-casino-royal.test/bonus
    www.slots-jackpot.test/play/777 poker-win-cash.test/join sportsbet-odds.test/free-bet bet-and-win.test/signup/bonus
    roulette-tips.test/casino lotto-winner.test/claim-prize you-won-a-phone.test/claim free-gift-cards.test/survey
    www.hot-singles-chat.test/girls xxx-video-tube.test/watch/91 adult-webcams.test/live sexy-dating.test/join-free
    porn-clips.test/free/hd escort-girls.test/city nude-pics.test/gallery/3 payday-loans-fast.test/apply
    instant-cash-loan.test/no-credit-check debt-relief-now.test/offer www.cheap-credit.test/apply-now crypto-doubler.test/invest
    bitcoin-profit-bot.test/signup forex-millionaire.test/secret make-money-home.test/earn-cash get-rich-quick.test/join
    replica-rolex.test/shop/sale fake-handbags.test/outlet www.designer-outlet-sale.test/cheap/70-off cheap-sneakers.test/buy/sale
    buy-followers.test/instagram buy-backlinks.test/seo/package seo-link-exchange.test/links/4 free-directory-submit.test/add-link
    article-spinner.test/spam/12 link-wheel.test/out?id=9 clickbank-offers.test/aff/go ad-tracker.test/click?cid=31
    pixel-track.test/imp/728x90 banner-ads-server.test/adserve/9 popunder-ads.test/redirect/88 www.affiliate-clicks.test/track/out
    free-movie-download.test/torrent/hd crack-keygen.test/serial/full warez-files.test/download/crack mp3-free-download.test/get
    verify-account-login.test/secure/update bank-login-confirm.test/signin/verify paypall-support.test/limited/account
    essay-writing-cheap.test/order buy-diploma.test/degree/order cheap-flights-deals.test/promo/click vape-discount.test/coupon
""".split()
#: Those to allow inform, teach or belong to people and institutions.
ALLOWED_EXAMPLES = """
    www.city-library.test/opening-hours university.test/research/physics news-herald.test/world/2023/05/election
    museum-of-history.test/collection/12 docs.parser-guide.test/tutorial/3 blog.gardening-notes.test/roses weather-office.test/forecast/coast
    recipes-from-home.test/bread/rye parliament.test/debates/2021/march school-district.test/calendar hospital.test/patients/visiting
    journal-of-botany.test/articles/771 www.mountain-club.test/trails/north river-trust.test/reports/annual theatre.test/programme/autumn
    encyclopedia.test/wiki/Volcano en.dictionary.test/word/harbour forum.woodworking.test/thread/8812 maths-help.test/algebra/lesson-4
    open-source-project.test/docs/install code-archive.test/projects/parser/readme www.town-council.test/minutes/2020
    astronomy-society.test/observing/planets old-maps.test/europe/1820 local-paper.test/sport/football/report
    farmers-weekly.test/crops/wheat birdwatching.test/species/heron railway-history.test/stations/57 poetry-archive.test/poets/letters
    language-course.test/lessons/grammar chess-club.test/games/1988 orchestra.test/concerts/season www.law-review.test/cases/contract
    statistics-bureau.test/tables/population health-service.test/conditions/asthma philosophy-notes.test/essays/ethics
    photography-diary.test/2019/iceland cycling-routes.test/lakes family-tree.test/surnames/miller kitchen-chemistry.test/experiments
    film-festival.test/reviews/documentary science-daily.test/articles/ocean-currents computing-history.test/machines/early
    blog.travelling-slowly.test/2016/portugal archive.letters.test/volume/2/page/40 knitting-patterns.test/scarves village-hall.test/events
    geology-field-trips.test/notes/limestone translation-forum.test/questions/311 student-union.test/about www.church-music.test/choir
    bibliothek.test/kataloge/neu musee.test/expositions/peinture universidad.test/facultad/historia zeitung.test/politik/artikel/90
    m.regional-news.test/story/4410 people.institute.test/staff/publications woodland-trust.test/visit home.old-radio.test/repair/valves
""".split()


def example_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: ``url`` and ``blocked`` (1.0 or 0.0)."""
    rows = [(f"https://{u}", 1.0) for u in BLOCKED_EXAMPLES] + [(f"https://{u}", 0.0) for u in ALLOWED_EXAMPLES]
    return spark.createDataFrame(rows, "url string, blocked double").coalesce(1)


def host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host_: Column, path_: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (host, path, verdict) that fits, as a struct of ``rule`` and ``verdict``; else null.

    A rule fits its host and every subdomain of it, on paths that start with the
    rule's. Rules are configuration: each becomes a condition of the plan.
    """
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host_ == rule_host) | F.endswith(host_, F.lit("." + rule_host))) & F.startswith(path_, F.lit(rule_path))
        best = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(best)
    return best


def train_url_model(labelled: DataFrame, features: int = 1 << 14, longest: int = 4) -> PipelineModel:
    """A logistic regression of ``blocked`` on hashed character n-grams (3 to ``longest``) of ``url``.

    ``labelled`` is small: training goes over it many times.
    """
    stages: list = [RegexTokenizer(inputCol="_address", outputCol="_chars", pattern=".", gaps=False, toLowercase=True)]
    sizes = range(3, longest + 1)
    for n in sizes:
        stages.append(NGram(n=n, inputCol="_chars", outputCol=f"_{n}grams"))
        stages.append(HashingTF(numFeatures=features, binary=True, inputCol=f"_{n}grams", outputCol=f"_{n}hashed"))
    stages.append(VectorAssembler(inputCols=[f"_{n}hashed" for n in sizes], outputCol="_features"))
    stages.append(LogisticRegression(featuresCol="_features", labelCol="blocked", regParam=0.01, probabilityCol="_p",
                                     rawPredictionCol="_raw", predictionCol="_predicted"))
    return Pipeline(stages=stages).fit(labelled.select(_address(host("url"), path("url")), "blocked"))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]],
    labelled: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    block_from: float = 0.6,
) -> DataFrame:
    """A verdict on each page's address: the longest fitting rule's, else the model's.

    Returns a row per page: the id, ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict`` (``allow`` or ``block``) and ``block_probability``. Null
    addresses and those without ``://`` have an empty host and path and are
    judged by the model on an empty address. Rows are judged one by one, so
    repeats stay; a table without rows gives none.
    """
    model = train_url_model(example_urls(pages.sparkSession) if labelled is None else labelled)
    parts = pages.select(pages[id_col].alias("_id"), host(pages[url_col]).alias("host"), path(pages[url_col]).alias("path"))
    scored = model.transform(parts.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)).select("*", _address("host", "path")))
    probability = vector_to_array("_p")[1]
    return scored.select(
        F.col("_id").alias(id_col),
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(probability >= block_from, "block").otherwise("allow")).alias("verdict"),
        probability.alias("block_probability"),
    )


def _address(host_: Column | str, path_: Column | str) -> Column:
    """Host and path as the model sees them, with marks at both ends."""
    return F.concat(F.lit("^"), host_, F.lit(" "), path_, F.lit("$")).alias("_address")
