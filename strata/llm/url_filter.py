"""URL filtering by rules, word segmentation and naive Bayes.

Host labels often run words together.  A unigram model, counted over the words
of all pages, splits them into the likeliest words (Viterbi).  A multinomial
naive Bayes model then scores the words of host and path.  It learns from the
URLs themselves: those that contain one of a few unwanted seed words teach what
else such URLs say.  Both classes are smoothed towards the words' overall
shares, so that common words say nothing where unwanted URLs are rare, and a
table's size does not change the verdicts.  Host rules come first; the longest
that fits decides.

Edge cases: a NULL url, or one without ``://``, has an empty host and path and
is allowed.  Repeated rows are judged each on their own.  NULL page texts add
no words.  Runs of over 200 letters are segmented in pieces of 200.  An empty
table gives an empty result.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import stage
from strata.llm.textbytes import BY_KIND, WORD, batches, tokens

# Words that mark an unwanted URL when the model is trained, by topic.  Words
# with a common harmless use, such as "drugs" or "win", are left to the model.
SEED_TOPICS = {
    "adult": ("adult", "camgirls", "erotic", "escorts", "hentai", "milf", "nudes", "porn", "porno", "sexcam", "xxx"),
    "advertising": ("ads", "adserver", "adservice", "advert", "advertising", "adverts", "adware", "doubleclick", "popunder", "popups"),
    "drugs": ("cialis", "levitra", "oxycontin", "pills", "steroids", "tramadol", "valium", "viagra", "xanax"),
    "gambling": ("baccarat", "bets", "betting", "blackjack", "bookmaker", "casino", "casinos", "gambling", "jackpot", "poker", "roulette", "slots"),
    "malware": ("botnet", "cracks", "keygen", "keylogger", "malware", "phishing", "ransomware", "spyware", "warez"),
    "spam": ("backlinks", "clickbait", "freebies", "giveaways", "spam", "spammer", "spammers"),
}
SEED_WORDS = tuple(word for words in SEED_TOPICS.values() for word in words)
# Seed words that many harmless words contain, such as "downloads" and "alphabets".
# They count only where separators set them apart.
ONLY_APART = ("ads", "adult", "advert", "bets", "cracks", "erotic", "escorts", "pills", "poker", "slots", "spam")
# Share of URLs taken to be unwanted before their words are read, and how much
# likelier a seed word is in an unwanted URL than in another.
UNWANTED_SHARE, SEED_RATIO = 0.05, 1000.0
# Words of the overall mix that each class is smoothed with, as a share of all
# words, and average sightings that every word starts with.
SMOOTHING, FIRST_SIGHTINGS = 0.05, 5.0
LONGEST_WORD = 24
BINS = 1 << 16
# A run of letters; longer runs are read in pieces of this length.
_NAME = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]{1,200}"
_TAG = re.compile(r"<(?:script|style)\b.*?</(?:script|style)>|<[^>]*>", re.S | re.I)


def lower_ascii(text: Column | str) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = [F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2)]
    return lower_ascii(part[0]), part[1]


def word_counts(pages: DataFrame, text_col: str) -> DataFrame:
    """(hash, n): how often each word occurs in all pages' texts, markup left out."""
    def count(frames):
        for frame in frames:
            for _, texts in batches([_TAG.sub(" ", t) if t else "" for t in frame["text"]]):
                hashes, kinds, _ = tokens([t.lower() for t in texts], BY_KIND)
                values, sums = np.unique(hashes[kinds == WORD], return_counts=True)
                yield pd.DataFrame({"hash": values.view(np.int64), "n": sums})
    counted = pages.select(F.col(text_col).alias("text")).mapInPandas(count, "hash long, n long")
    return counted.groupBy("hash").agg(F.sum("n").alias("n"))


def _word_hash(words: list[str]) -> np.ndarray:
    hashes, _, _ = tokens([w.encode("utf-8", "replace") for w in words], np.full(256, WORD, dtype=np.uint8) * (np.arange(256) != 32))
    return hashes.view(np.int64)


def _substrings(frames):
    """Every part of each name that could be a word."""
    for frame in frames:
        for name in frame["name"]:
            spans = [(i, j) for i in range(len(name)) for j in range(i + 1, min(len(name), i + LONGEST_WORD) + 1)]
            yield pd.DataFrame({"name": name, "from": [i for i, _ in spans], "to": [j for _, j in spans],
                                "hash": _word_hash([name[i:j] for i, j in spans])})


def best_split(name: str, spans: list[tuple[int, int, int]], total: float) -> list[str]:
    """The likeliest words of ``name``; spans are (from, to, count) of known words.

    An unknown word of n letters has probability 1 / (total * 10**n).
    """
    ending = {}
    for start, end, n in spans:
        ending.setdefault(end, []).append((start, np.log(n / total)))
    best, cut = [0.0] + [-np.inf] * len(name), [0] * (len(name) + 1)
    for end in range(1, len(name) + 1):
        known = {start for start, _ in ending.get(end, ())}
        unknown = [(start, -np.log(total) - (end - start) * np.log(10)) for start in range(max(0, end - 64), end)
                   if start not in known]
        for start, weight in [*ending.get(end, ()), *unknown]:
            if best[start] + weight > best[end]:
                best[end], cut[end] = best[start] + weight, start
    words, end = [], len(name)
    while end:
        words.append(name[cut[end]:end])
        end = cut[end]
    return words[::-1]


def _believable(words: list[str], known: set[str]) -> bool:
    """Whether seed words found inside a longer name are likely meant as such.

    Words before a seed word must be known and words after it whole; two seed
    words vouch for each other."""
    seeds = [i for i, word in enumerate(words) if word in SEED_WORDS]
    if len(words) == 1 or not seeds or len(seeds) > 1:
        return True
    before, after = words[:seeds[0]], words[seeds[0] + 1:]
    return (words[seeds[0]] not in ONLY_APART and all(len(word) > 2 and word in known for word in before)
            and all(len(word) > 2 for word in after))


def split_name(name: str, spans: list[tuple[int, int, int]], total: float) -> list[str]:
    """The likeliest words of ``name``, or ``name`` itself where a seed word would only be a chance part of it."""
    words = best_split(name, spans, total)
    return words if _believable(words, {name[start:end] for start, end, _ in spans}) else [name]


def segment(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) for distinct names."""
    seeds = names.sparkSession.createDataFrame(
        [(int(h), 1) for h in _word_hash(list(SEED_WORDS))], "hash long, n long")
    counts = counts.unionByName(seeds).groupBy("hash").agg(F.sum("n").alias("n"))
    total = float(counts.agg(F.sum("n")).first()[0])
    parts = (names.mapInPandas(_substrings, "name string, from int, to int, hash long").join(counts, "hash")
             .groupBy("name").agg(F.collect_list(F.struct("from", "to", "n")).alias("spans")))

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([split_name(n, [(s["from"], s["to"], s["n"]) for s in (() if found is None else found)], total)
                          for n, found in zip(name, spans)])
    return names.join(parts, "name", "left").select("name", split("name", "spans").alias("words"))


def _bin(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BINS)).alias("bin")


def fitting_rules(urls: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """(row, fit): the longest rule for each URL that has one.  Rules are found by the host and the domains above it."""
    table = urls.sparkSession.createDataFrame([(*rule, i) for i, rule in enumerate(rules)], "decision string, domain string, start string, place int")
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.concat("domain", "start")
    return (urls.select("row", "path", F.explode(domains).alias("domain")).join(table, "domain")
            .where(F.startswith("path", F.col("start"))).groupBy("row")
            .agg(F.max(F.struct(F.length(rule).alias("length"), "place", rule.alias("rule"), "decision")).alias("fit")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url",
               text_col: str = "html", threshold: float = 0.0) -> DataFrame:
    """One row per page: id, host, path, rule, words, score and verdict.

    ``rules`` are (verdict, host, path start).  ``score`` is the log odds that
    the URL is unwanted.
    """
    host, path = host_and_path(url_col)
    urls = stage(pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
                 .withColumn("row", F.monotonically_increasing_id())
                 .withColumn("names", F.regexp_extract_all(F.concat("host", F.lit(" "), lower_ascii("path")), F.lit(_NAME), F.lit(0))), "urls")
    said = urls.select("row", F.explode("names").alias("name"))
    words = stage(segment(said.select("name").distinct(), stage(word_counts(pages, text_col), "page-words")), "url-words")
    used = stage(said.join(words, "name").select("row", F.explode("words").alias("word"))
                 .select("row", "word", _bin("word")), "url-tokens")
    is_seed = F.col("word").isin(*SEED_WORDS)
    unwanted = used.groupBy("row").agg(F.max(is_seed).alias("unwanted"))
    # Seed words name the classes, so their odds are given and not learned.
    per_bin = stage(used.where(~is_seed).join(unwanted, "row").groupBy("bin")
                    .agg(F.count_if("unwanted").alias("bad"), F.count_if(~F.col("unwanted")).alias("good")), "url-bins")
    sums = per_bin.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).first()
    bad, good = sums["bad"] or 0, sums["good"] or 0
    share = bad / max(1, bad + good)
    sightings = F.col("bad") + F.col("good") + FIRST_SIGHTINGS

    def likelihood(count: str, of_all: float) -> Column:
        """How much likelier a word is in a class than overall."""
        return ((F.col(count) + FIRST_SIGHTINGS * of_all) / sightings + SMOOTHING) / (of_all + SMOOTHING)

    odds = F.log(likelihood("bad", share)) - F.log(likelihood("good", 1 - share))
    prior = float(np.log(UNWANTED_SHARE / (1 - UNWANTED_SHARE)))
    word_odds = F.when(is_seed, float(np.log(SEED_RATIO))).otherwise(F.col("odds"))
    scores = (used.join(F.broadcast(per_bin.select("bin", odds.alias("odds"))), "bin", "left").groupBy("row")
              .agg((F.sum(word_odds) + prior).alias("score"), F.collect_list("word").alias("words")))
    verdict = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return (urls.join(scores, "row", "left").join(fitting_rules(urls, rules), "row", "left")
            .select(id_col, "host", "path", F.col("fit.rule").alias("rule"), "words", "score", F.coalesce("fit.decision", verdict).alias("verdict")))
