"""Verdicts that rest on the words of a URL alone; all addresses are invented for the tests."""

import math
import random
from itertools import combinations

import pytest

from strata.llm import url_filter

PROSE = "<p>news about the garden and the river house, free and cheap things to win on the farm track</p>" * 30


def verdicts(spark, urls):
    pages = spark.createDataFrame([(i, url, PROSE if i < 20 else None) for i, url in enumerate(urls)],
                                  "page_id long, url string, html string")
    return [r.verdict for r in url_filter.judge_urls(pages, []).orderBy("page_id").collect()]


@pytest.mark.parametrize("ordinary", [0, 30, 10_000])
def test_one_unwanted_url_is_found_among_any_number(spark, ordinary):
    got = verdicts(spark, ["https://casino-win.example.com/en/1"] + [f"https://river{i}.example.com/en/{i}" for i in range(ordinary)])
    assert got == ["block"] + ["allow"] * ordinary


def test_words_beside_seed_words_are_learned(spark):
    known = [f"https://casino-jackpotto.example.com/en/{i}" for i in range(20)]
    got = verdicts(spark, ["https://jackpotto.example.com/en/1", *known] + [f"https://garden.example.com/en/{i}" for i in range(2000)])
    assert got == ["block"] * 21 + ["allow"] * 2000


def test_each_topic_is_known_without_the_others(spark):
    hosts = {"adult": "escorts-city", "advertising": "adserver-east", "drugs": "cheap-pills", "gambling": "roulettehall",
             "malware": "keygen-store", "spam": "backlinks-shop"}
    assert set(hosts) == set(url_filter.SEED_TOPICS)
    ordinary = [f"https://river{i}.example.com/en/{i}" for i in range(200)]
    for topic, got in zip(hosts, verdicts(spark, [f"http://www.{host}.example.com/fr/1" for host in hosts.values()] + ordinary)):
        assert got == "block", topic
    assert set(verdicts(spark, ordinary)) == {"allow"}


HARMLESS = """downloads uploads threads grads nomads heads alphabets pokerface beads-shop pillsbury readspace adulthood advertorial
    specialist asteroids corticosteroids eroticism fordescorts nutcracks spamalot timeslots beadstring roads loads leads salads
    ballads gonads jihads tetbets diabetsia caterpillsoft spokersman aslotsof crackship cialdini""".split()


def test_harmless_names_that_contain_seed_words_are_allowed(spark):
    ordinary = [f"https://river{i}.example.com/en/{i}" for i in range(200)]
    got = dict(zip(HARMLESS, verdicts(spark, [f"https://{name}.example.net/en/1" for name in HARMLESS] + ordinary)))
    assert len(HARMLESS) >= 30 and [name for name, verdict in got.items() if verdict == "block"] == []


def test_names_made_of_unwanted_words_stay_blocked(spark):
    names = ["casinowin", "roulettehall", "free-bets", "ads-track", "spam-farm", "adult-x", "cheap-pills", "xxxporn", "viagracheap", "cheapviagra"]
    ordinary = [f"https://river{i}.example.com/en/{i}" for i in range(200)]
    got = dict(zip(names, verdicts(spark, [f"https://{name}.example.net/en/1" for name in names] + ordinary)))
    assert [name for name, verdict in got.items() if verdict == "allow"] == []


def test_splits_are_the_likeliest_of_all():
    """Against every way to cut a name."""
    rng = random.Random(1)
    for _ in range(200):
        name = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 9)))
        known = {name[i:j]: rng.randrange(1, 50) for i in range(len(name)) for j in range(i + 1, len(name) + 1) if rng.random() < 0.3}
        spans = [(i, j, known[name[i:j]]) for i in range(len(name)) for j in range(i + 1, len(name) + 1) if name[i:j] in known]

        def weight(words):
            return sum(math.log(known[w] / 500) if w in known else -math.log(500) - len(w) * math.log(10) for w in words)

        ways = [[name[a:b] for a, b in zip((0, *cuts), (*cuts, len(name)))]
                for n in range(len(name)) for cuts in combinations(range(1, len(name)), n)]
        assert abs(weight(url_filter.best_split(name, spans, 500.0)) - max(map(weight, ways))) < 1e-9
