"""URL parts, rules and the character models, on made-up addresses."""

import math
import random

import pytest

from courtline.llm.queries import URL_RULES
from courtline.llm.url_filter import ALPHABET, END, LONGEST, START, judged_urls, model_table, with_ratio

SCHEMA = "page_id long, url string, host string, rule int"


def judged(spark, urls):
    rows = judged_urls(spark.createDataFrame([(i, u, "clash", 1) for i, u in enumerate(urls)], SCHEMA), URL_RULES).collect()
    assert len(rows) == len(urls)
    return [(r.host, r.path, r.rule, r.verdict) for r in sorted(rows, key=lambda r: r.page_id)]


def test_parts_and_longest_rules(spark):
    assert judged(spark, [
        "https://WWW.Example.org/es/x?q#f", "http://example.org/en/12", "http://a.org/EN", "http://example.org/en/2",
        "http://a.com/fr/1", "http://a.com/de/1", "http://myexample.org/es/", "http://org", "http://org/", "//x.org/", None, "",
        "http://a.net?u=://b.org/", "http://a.com/fr", "HTTP://É.ORG/\n/b#",
    ]) == [
        ("www.example.org", "/es/x", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("a.org", "/EN", "org/", "allow"), ("example.org", "/en/2", "org/", "allow"), ("a.com", "/fr/1", "com/fr/", "allow"),
        ("a.com", "/de/1", "com/de/", "block"), ("myexample.org", "/es/", "org/", "allow"), ("org", "", None, "allow"),
        ("org", "/", "org/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("a.net", "", None, "allow"), ("a.com", "/fr", None, "allow"), ("É.org", "/\n/b", "org/", "allow")]


def test_models_carry_the_rules_over_to_other_hosts(spark):
    rng = random.Random(1)
    good = lambda: "-".join(rng.choices(["garden", "history", "lesson", "river"], k=3))
    bad = lambda: "-".join(rng.choices(["casino", "xxbet", "jackpot", "pokerz"], k=3))
    urls = [f"http://a{i}.com/fr/{good()}" for i in range(600)] + [f"http://a{i}.com/de/{bad()}" for i in range(600)]
    new = [f"http://b{i}.net/{good()}" for i in range(100)] + [f"http://b{i}.net/{bad()}" for i in range(100)]
    verdicts = [v[3] for v in judged(spark, urls + new)[1200:]]
    assert verdicts[:100].count("allow") > 90 and verdicts[100:].count("block") > 90


def plain_probability(texts, context, character):
    """The chance of a character after a context, by looking through all texts each time."""
    chance = 1 / ALPHABET
    for start in range(len(context), -1, -1):
        shorter = context[start:]
        after = [t[i + len(shorter)] for t in texts for i in range(len(t) - len(shorter)) if t.startswith(shorter, i)]
        if not after:
            break
        chance = (after.count(character) + len(set(after)) * chance) / (len(after) + len(set(after)))
    return chance


def test_ratios_equal_those_of_a_plain_model(spark):
    rng = random.Random(3)
    address = lambda letters: "h.org/" + "".join(rng.choices(letters, k=rng.randrange(1, 12)))
    known = [(address("aab-é"), True) for _ in range(12)] + [(address("abbz"), False) for _ in range(9)]
    new = [known[0][0], "h.org/abab", "h.org/zzé", "other.net/q", ""]
    model = model_table(spark.createDataFrame(known, "address string, allow boolean"))
    urls = spark.createDataFrame([(i, a, "", i % 2) for i, a in enumerate(new)], "id long, host string, path string, block long")
    found = [r.ratio for r in with_ratio(urls, model).orderBy("id").collect()]
    classes = [[START + a + END for a, allow in known if allow == wanted] for wanted in (True, False)]
    for a, ratio in zip(new, found):
        text, expected = START + a + END, 0.0
        for i in range(1, len(text)) if a else ():
            good, bad = (plain_probability(c, text[max(0, i + 1 - LONGEST):i], text[i]) for c in classes)
            expected += (math.log(good) - math.log(bad)) / (len(text) - 1)
        assert ratio == pytest.approx(expected), a


def test_rare_words_count_among_many_urls(spark):
    """Words of six made-up urls are still known after half a million other characters of each class."""
    rng = random.Random(2)
    filler = lambda: "-".join(rng.choices(["garden", "history", "lesson", "river"], k=70))
    urls = [f"http://a{i}.com/{part}/{filler()}" for i in range(1000) for part in ("fr", "de")]
    urls += [f"http://c{i}.com/{part}/{word}" for i in range(6) for part, word in (("fr", "quokkabuzz"), ("de", "jxckpzwt"))]
    new = ["http://b.net/quokkabuzz", "http://b.net/jxckpzwt"]
    rows = spark.createDataFrame([(i, u, "clash", 1) for i, u in enumerate(urls + new)], SCHEMA)
    good, bad = (r.ratio for r in judged_urls(rows, URL_RULES).where(f"page_id >= {len(urls)}").orderBy("page_id").collect())
    assert good > 0.5 and bad < -0.5


def test_no_pages(spark):
    assert judged(spark, []) == []
