"""Judging URLs by rules, and by a model of their spelling where no rule fits.

A rule is a host and a path prefix.  It covers the host and its subdomains, and
the longest rule that fits decides.  Other URLs go to a logistic regression on
hashed character n-grams of host and path, trained on the small labelled table
below (or on another one).

A null URL, or one without ``://``, has an empty host and path; the model then
sees no n-grams and allows it.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 14

#: Labelled examples.  Unwanted sites are made up, a line for each kind: gambling,
#: medicine without prescription, adult content, advertising and tracking, link
#: spam, loans and prizes, pirated software, counterfeit goods.
BLOCKED = """
vegas-casino-online.com/slots luckycasino.bet/bonus casinoroom.net/roulette pokerbets.club/join bet-now-football.com/odds slotmachines-win.com/jackpot livebets.info/betting
genericpills.net/viagra buy-cialis-cheap.com/order cheapmeds-noprescription.biz/pills dietpills-fast.com/buy cheap-steroids.info/shop pills4less.biz/cheap
xxx-tube-free.com/videos hotsexcams.net/live nudegirls-chat.com/free pornvidz.net/xxx adultdating-tonight.com/sex escort-adult.info/girls
popads-server.com/click adtracking-pixel.net/track bannerads.biz/ads/impression clicktracker.info/track adserver-network.com/ads tracking-ads.biz/redirect
buybacklinks.biz/seo spamlinks-exchange.com/links linkfarm-directory.info/links seospam-tools.net/backlinks articlespam.biz/spin contentfarm-auto.info/spam
payday-cash-now.com/loan instantloans-nocredit.biz/apply youwon-prize.info/claim free-giftcard-winner.com/claim getrich-crypto.biz/double free-money-fast.info/free
crackedsoftware.info/keygen warezdownloads.biz/crack serialkeygen.net/crack freetorrents-movies.info/download nulled-scripts.biz/free
replica-rolex-watches.com/cheap fakehandbags-outlet.biz/sale cheap-replica-shoes.info/buy
""".split()
#: Ordinary sites are well-known ones: reference, code, news, shops, networks, offices, schools, travel, hobbies.
ALLOWED = """
en.wikipedia.org/wiki/Library de.wikipedia.org/wiki/Haus www.britannica.com/topic/history www.merriam-webster.com/dictionary/house archive.org/details/texts
gitlab.com/explore/projects stackoverflow.com/questions/tagged/python docs.python.org/3/library/index.html spark.apache.org/docs/latest www.kernel.org/doc/html pypi.org/project/pandas developer.mozilla.org/en-US/docs/Web
www.bbc.co.uk/news/world www.nytimes.com/section/science www.theguardian.com/books www.lemonde.fr/culture www.spiegel.de/wissenschaft elpais.com/deportes www.reuters.com/markets www.npr.org/podcasts apnews.com/article/weather
www.amazon.com/books/best-sellers www.ebay.com/itm/camera www.ikea.com/us/en/cat/tables www.target.com/c/kitchen www.walmart.com/cp/grocery www.etsy.com/shop/pottery www.homedepot.com/b/tools
www.facebook.com/events x.com/home www.reddit.com/r/gardening www.youtube.com/watch www.instagram.com/explore medium.com/tag/design www.pinterest.com/ideas
www.irs.gov/forms www.nasa.gov/missions europa.eu/institutions www.who.int/health-topics www.cityofchicago.org/city/en/depts www.gov.uk/browse/driving www.loc.gov/collections
www.mit.edu/education www.ox.ac.uk/admissions www.coursera.org/courses arxiv.org/abs/list www.nature.com/articles www.jstor.org/journal scholar.google.com/citations
www.booking.com/hotel www.tripadvisor.com/Restaurants www.bahn.de/fahrplan www.lonelyplanet.com/italy maps.google.com/place www.airbnb.com/rooms www.cheapflights.com/deals www.weather.com/forecast
www.allrecipes.com/recipe/bread www.chess.com/play www.goodreads.com/book/show www.imdb.com/title www.espn.com/nba/scores www.musescore.org/handbook www.nationalgeographic.com/animals
www.microsoft.com/download www.apple.com/support www.adobe.com/products www.mozilla.org/firefox www.intel.com/content www.ibm.com/cloud www.paypal.com/signin
www.webmd.com/drugs www.mayoclinic.org/diseases-conditions www.bankofamerica.com/mortgage www.salesforce.com/products www.adac.de/verkehr www.betterhomes.com/garden
""".split()


def grams(host: str, path: str) -> list[int]:
    """Buckets of the 3- to 5-letter n-grams of host and path, each marked with its part.

    The host counts without a leading ``www.`` and its last label: wanted and unwanted sites share both.
    """
    out = []
    name = host.removeprefix("www.").rpartition(".")[0]
    for mark, part in (("h", f"^{name}$" if name else ""), ("p", path)):
        part = part.encode()
        out += [zlib.crc32(part[i : i + n], ord(mark)) % BUCKETS for n in (3, 4, 5) for i in range(len(part) - n + 1)]
    return out


def train(blocked: Sequence[str] = BLOCKED, allowed: Sequence[str] = ALLOWED, penalty: float = 1e-4, steps: int = 2000) -> np.ndarray:
    """Weights per bucket, and the intercept last, from labelled "host/path" texts; both labels weigh the same."""
    rows = [(grams(h, slash + p), y) for urls, y in ((blocked, 1), (allowed, 0)) for h, slash, p in (u.partition("/") for u in urls)]
    x = np.zeros((len(rows), BUCKETS + 1))
    for i, (own, _) in enumerate(rows):
        np.add.at(x[i], own, 1 / np.sqrt(max(1, len(own))))
        x[i, -1] = 1
    y, w = np.array([y for _, y in rows]), np.zeros(BUCKETS + 1)
    weight = np.where(y == 1, 0.5 / max(1, len(blocked)), 0.5 / max(1, len(allowed)))
    for _ in range(steps):
        w -= 0.5 * (x.T @ (weight * (1 / (1 + np.exp(-x @ w)) - y)) + penalty * w)
    return w


def _unwanted(host: Column, path: Column, weights: np.ndarray) -> Column:
    weights = weights.astype(np.float32)

    @F.arrow_udf(T.DoubleType())
    def chance(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [grams(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
        margins = [weights[own].sum() / np.sqrt(len(own)) + weights[-1] if own else -10.0 for own in found]
        return pa.array(1 / (1 + np.exp(-np.array(margins, np.float64))), pa.float64())

    return chance(host, path)


def judged(df: DataFrame, rules: Mapping[str, str], url_col: str = "url", weights: np.ndarray | None = None) -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule``, ``verdict`` and the model's ``unwanted`` (0 to 1).

    ``rules`` maps "host/path prefix" to "allow" or "block".  Columns of those
    names are replaced.
    """
    own = [c for c in df.columns if c not in ("host", "path", "rule", "verdict", "unwanted")]
    after = F.when(F.contains(F.col(url_col), F.lit("://")), F.substring(url_col, F.instr(F.col(url_col), "://") + 3, F.lit(2**31 - 1)))
    parts = df.select(*own, F.coalesce(after, F.lit("")).alias("_after"))
    host = F.translate(F.regexp_extract("_after", "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = parts.select(*own, host.alias("host"), F.regexp_extract("_after", "^[^/?#]*([^?#]*)", 1).alias("path"))
    rule = F.lit(None).cast("string")
    for text in sorted(rules, key=len):  # the longest is asked first
        at, slash, prefix = text.partition("/")
        fits = ((F.col("host") == at) | F.endswith(F.col("host"), F.lit(f".{at}"))) & F.startswith(F.col("path"), F.lit(slash + prefix))
        rule = F.when(fits, text).otherwise(rule)
    parts = parts.withColumn("rule", rule).withColumn("unwanted", _unwanted(F.col("host"), F.col("path"), train() if weights is None else weights))
    verdict = F.when(F.col("unwanted") >= 0.5, "block").otherwise("allow")
    for text, answer in rules.items():
        verdict = F.when(F.col("rule") == text, answer).otherwise(verdict)
    return parts.withColumn("verdict", verdict)
