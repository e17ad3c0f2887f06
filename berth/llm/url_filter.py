"""Judge URLs by rules on host and path, and the rest by logistic regression on hashed character n-grams.

Everything runs as DataFrame expressions and Spark's own learner; no Python runs on the executors. The model is
trained from a small table of labelled URLs, so it can be refitted in seconds when the table changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

N_BUCKETS = 1 << 14
GRAM_SIZES = (3, 4, 5)
#: Share of unwanted pages that the model expects among URLs it has no other evidence on.
UNWANTED_SHARE = 0.3

#: Hosts and paths of unwanted pages: spam farms, pill and casino shops, adult and pirated content, link traps.
UNWANTED_URLS = """
www.spam-links.test/fr/7 www.buy-pills-online.test/de/12 cheap-meds.test/es/88 cheap-viagra.test/en/3
free-pills.test/fr/19 weight-loss-pills.test/en/640 online-casino.test/en/5
free-casino-spins.test/es/230 win-big-casino.test/en/9 poker-bonus.test/en/27
sport-bets-free.test/de/4 click-track-ads.test/en/66 ads-server.test/es/501 xxx-videos.test/en/93
adult-cams.test/fr/15 porn-tube.test/de/702 hot-singles.test/en/31 free-download-crack.test/en/6
warez-serials.test/es/77 payday-loans.test/en/58 fast-cash-loan.test/fr/2 win-prize.test/en/404
free-gift-card.test/de/21 replica-watches.test/en/17 cheap-replica-bags.test/es/9
link-farm.test/en/830 seo-backlinks.test/fr/64 crypto-doubler.test/en/1 click-here-win.test/de/55
""".split()
#: Hosts and paths of ordinary pages.
WANTED_URLS = """
www.university.test/en/research news.daily.test/en/2024 blog.gardening.test/en/roses
library.city.test/catalog docs.software.test/guide www.museum.test/fr/visite m.weather.test/de/heute
recipes.kitchen.test/soup www.school.test/es/cursos forum.cycling.test/topic
science.journal.test/article www.hospital.test/contact history.archive.test/en/1900
blog.travel.test/fr/alpes www.orchestra.test/de/programm maps.region.test/en/hiking
www.council.test/minutes blog.teacher.test/en/lessons m.news.test/es/deportes
www.theatre.test/en/season books.review.test/novel www.farm-museum.test/en/tractor
charity.relief.test/report www.railway.test/timetable blog.astronomy.test/en/moon
www.parliament.test/de/debatte help.editor.test/faq www.dictionary.test/en/word
films.festival.test/fr/archive www.bakery.test/en/bread www.harbour.test/en/585
blog.pottery.test/en/61 garden-club.test/de/717/ m.cinema.test/fr/88.html www.post-office.test/es/14
book-shop.test/en/390
""".split()


class UrlRule(NamedTuple):
    """`allow` or `block` for a host with its subdomains, and the paths that begin with `path`."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) after the first `://`, and the path up to `?` or `#`; empty without `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def _grams(text: Column) -> Column:
    """All character n-grams of a text, or the text itself where it is shorter."""

    def runs(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        return F.transform(starts, lambda start: text.substr(start, F.lit(size)))

    return F.concat(*map(runs, GRAM_SIZES))


def _features(pages: DataFrame) -> DataFrame:
    """Add the hashed n-grams of `host` and `path`, each marked at its ends."""
    marked = F.concat(F.lit("^"), "host", F.lit("$"), "path", F.lit("$"))
    return HashingTF(numFeatures=N_BUCKETS, binary=True, inputCol="url_grams", outputCol="url_features").transform(pages.withColumn("url_grams", _grams(marked)))


def train_url_model(labelled: DataFrame, unwanted_share: float = UNWANTED_SHARE) -> LogisticRegressionModel:
    """Fit `url, unwanted` (0 or 1), weighted as if `unwanted_share` of all URLs were unwanted.

    Rows without a label are left out. Raises ValueError if one of the labels has no row.
    """
    host, path = host_and_path(F.col("url"))
    rows = labelled.where("unwanted is not null").select(host.alias("host"), path.alias("path"), F.col("unwanted").cast("double").alias("label")).coalesce(1)
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if set(counts) != {0.0, 1.0}:
        raise ValueError("labelled URLs of both kinds are needed")
    weight = F.when(F.col("label") == 1, unwanted_share / counts[1.0]).otherwise((1 - unwanted_share) / counts[0.0])
    rows = rows.withColumn("weight", weight * sum(counts.values()))
    return LogisticRegression(
        featuresCol="url_features", labelCol="label", weightCol="weight", probabilityCol="url_probability", rawPredictionCol="url_raw", predictionCol="url_prediction", regParam=0.01, maxIter=100
    ).fit(_features(rows))


def stated_labels(spark: SparkSession) -> DataFrame:
    """The labelled URLs listed in this module, as `url, unwanted`."""
    rows = [(f"https://{url}", 1) for url in UNWANTED_URLS] + [(f"https://{url}", 0) for url in WANTED_URLS]
    return spark.createDataFrame(rows, "url string, unwanted int")


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], model: LogisticRegressionModel, block_from: float = 0.65) -> DataFrame:
    """Add `host, path, rule, unwanted_score, verdict` to every row of `pages` (`url`).

    A rule fits its host and all subdomains if the path starts with the rule's; of those that fit, the longest decides
    and is named in `rule` (null if none fits). The model decides the rest: `block` from a score of `block_from` on. A
    null URL or one without `://` has an empty host and path and is judged by the model. Columns of these five names
    in the input are replaced, and those beginning with `url_` are dropped. Rules are a short list: each is a condition in the plan.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.drop("host", "path", "rule", "unwanted_score", "verdict", *(c for c in pages.columns if c.startswith("url_"))).withColumns({"host": host, "path": path})
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    scored = model.transform(_features(pages)).withColumn("unwanted_score", vector_to_array("url_probability")[1])
    by_model = F.when(F.col("unwanted_score") >= block_from, "block").otherwise("allow")
    return scored.withColumns({"rule": rule, "verdict": F.coalesce(verdict, by_model)}).select(*pages.columns, "rule", "unwanted_score", "verdict")
