"""Test URL rule matching and the Bloom filter cascade against exact lookups."""

import random

import pyarrow as pa
import pytest

from reelrank.execution import create_local_df
from reelrank.llm import url_filter
from reelrank.llm.bloom_cascade import BloomCascade
from reelrank.llm.url_filter import apply_url_rules
from tests.helpers import sort_rows, rows_of

# All URLs and rules are synthetic test data.
RULES = [
    ("allow", "org", "/"),
    ("block", "Example.ORG", "/es/"),
    ("allow", "good.example.org", "/"),
    ("block", "spam.test", None),
    ("allow", "spam.test", ""),
    ("allow", "a.tie.test", "/"),
    ("block", "tie.test", "/ab"),
    ("block", None, "/"),
    ("block", "org", "no-slash"),
    (None, "org", "/x"),
]
LONG_HOST = "a." * 20_000 + "org"
LONG_PATH = "/p" * 20_000
CASES = [
    (
        "https://WWW.Example.org/es/1?x=/y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/ES/#top", "example.org", "/ES/", "org/", "allow"),
    ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    (
        "https://good.example.org/es/",
        "good.example.org",
        "/es/",
        "good.example.org/",
        "allow",
    ),
    ("https://example.org?to=/es/", "example.org", "", None, "allow"),
    ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://É.spam.test#a://b", "É.spam.test", "", "spam.test", "block"),
    ("http://a.tie.test/ab c\nd", "a.tie.test", "/ab c\nd", "a.tie.test/", "allow"),
    (f"://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "org/", "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_rules_df(spark, rows):
    return create_local_df(spark, rows, "verdict string, host string, path string")


def test_longest_matching_rule_applies_without_join_or_shuffle(spark):
    rows = [(case[0], "stale") for case in CASES * 2]
    pages = create_local_df(spark, rows, "url string, rule string")
    result = apply_url_rules(pages, make_rules_df(spark, RULES * 2))
    assert rows_of(result) == sort_rows(CASES * 2)
    plan = result._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def reference_verdict(rules_by_host, host, path):
    labels = host.split(".")
    matches = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain in (".".join(labels[n:]) for n in range(len(labels)))
        for verdict, prefix in rules_by_host.get(domain, [])
        if path.startswith(prefix)
    ]
    return max(matches, default=(0, 0, "allow", None))[2:]


def test_large_varied_rule_set_matches_reference(spark):
    rng, rules_by_host = random.Random(0), {}
    depths = rng.choices(range(1, 25), k=40_000)
    hosts = [
        ".".join(rng.choices("abc", k=depth)) + f".t{depth % 9}" for depth in depths
    ]
    paths = ["/" + "".join(rng.choices("xé/", k=150)) for _ in range(3)]

    def sample_url():
        return rng.choice(hosts), rng.choice(paths)[: rng.randrange(150)]

    rules = [(rng.choice(["allow", "block"]), *sample_url()) for _ in range(100_000)]
    assert (
        len({(verdict, host.count("."), len(path)) for verdict, host, path in rules})
        > 5000
    )
    for verdict, host, path in rules:
        rules_by_host.setdefault(host, []).append((verdict, path))
    templates = rng.choices(["{}", "www.{}", "{}x"], k=1000)
    urls = [
        (template.format(host), path)
        for template, (host, path) in zip(templates, iter(sample_url, None))
    ]
    pages = create_local_df(
        spark, [(f"https://{host}{path}",) for host, path in urls], "url string"
    )
    actual = rows_of(
        apply_url_rules(pages, make_rules_df(spark, rules)),
        "host",
        "path",
        "verdict",
        "rule",
    )
    assert actual == sort_rows(
        (*url, *reference_verdict(rules_by_host, *url)) for url in urls
    )


def test_unlisted_host_skips_path_lookup(spark, monkeypatch):
    build, universes = BloomCascade.build, []

    def build_spy(listed, universe, max_bytes):
        universes.append(rows_of(universe))
        return build(listed, universe, max_bytes)

    monkeypatch.setattr(url_filter.BloomCascade, "build", build_spy)
    apply_url_rules(
        create_local_df(spark, [("http://a.net/es/",)], "url string"),
        make_rules_df(spark, RULES),
    )
    assert universes == [[("a.net",), ("net",)], []]


def test_empty_rules_use_default_and_empty_pages_return_no_rows(spark):
    pages = create_local_df(spark, [("http://a.test/",)], "url string")
    result = apply_url_rules(pages, make_rules_df(spark, []), default="block")
    assert rows_of(result, "rule", "verdict") == [(None, "block")]
    assert apply_url_rules(pages.limit(0), make_rules_df(spark, RULES)).collect() == []


def test_cascade_eliminates_first_level_false_positives(spark):
    universe = spark.range(200_000).selectExpr("string(id % 100000) AS key")
    members = spark.range(0, 120_000, 40).selectExpr("string(id) AS key")
    cascade = BloomCascade.build(members, universe)
    keys = pa.array(map(str, range(100_000)))
    assert cascade.holds(keys).tolist() == [n % 40 == 0 for n in range(100_000)]
    assert cascade.levels[0].may_hold(keys).sum() > 2500 and len(cascade.levels) >= 3
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 3000
    with pytest.raises(ValueError, match="max_bytes"):
        BloomCascade.build(members, universe, max_bytes=100)
