"""Tests for URL filtering. All URLs and rules are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_sorted_rows
from wakeline.llm import url_filter
from wakeline.llm.url_filter import DigestShard, classify_urls

RULES = [
    ("test", "/", "allow"),
    ("Shop.Test", "/é/", "block"),
    ("shop.test", "/é/free", "allow"),
    ("a.tie.test", "/", "allow"),
    ("tie.test", "/ab", "block"),
    ("both.test", None, "allow"),
    ("both.test", "", "block"),
    (None, "/", "block"),
    ("other", "/", None),
    *((f"site{n}.test", "/", "block") for n in range(300)),
]
EXPECTED_VERDICTS = {
    "HTTP://WWW.SHOP.TEST/é/x?to=a://b/#c": (
        "www.shop.test",
        "/é/x",
        "shop.test/é/",
        "block",
    ),
    "http://shop.test/é/freely": (
        "shop.test",
        "/é/freely",
        "shop.test/é/free",
        "allow",
    ),
    "http://workshop.test/é/x": ("workshop.test", "/é/x", "test/", "allow"),
    "http://shop.test/É/": ("shop.test", "/É/", "test/", "allow"),
    "http://shop.test?/é/": ("shop.test", "", None, "allow"),
    "http://a.tie.test/ab": ("a.tie.test", "/ab", "a.tie.test/", "allow"),
    "http://both.test": ("both.test", "", "both.test", "block"),
    "http://other/": ("other", "/", None, "allow"),
    "shop.test/é/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"x://{'a.' * 20_000}test/{'b' * 50_000}": (
        "a." * 20_000 + "test",
        "/" + "b" * 50_000,
        "test/",
        "allow",
    ),
} | {
    f"x://site{n}.test/": (f"site{n}.test", "/", f"site{n}.test/", "block")
    for n in range(300)
}


def run_url_filter(spark, urls, rules, **options):
    pages_df = spark.createDataFrame(
        [(None, url, 0) for url in urls], "page_id long, url string, rule int"
    )
    rules_df = spark.createDataFrame(rules, "host string, path string, verdict string")
    return collect_sorted_rows(
        classify_urls(pages_df, rules_df, **options).drop("page_id")
    )


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 0])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, max_index_bytes):
    monkeypatch.setattr(url_filter, "_SHARD_BYTES", 3000)
    actual = run_url_filter(
        spark,
        [*EXPECTED_VERDICTS, *EXPECTED_VERDICTS],
        RULES,
        max_index_bytes=max_index_bytes,
    )
    assert sorted(actual, key=str) == sorted([*EXPECTED_VERDICTS.values()] * 2, key=str)


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], RULES) == []
    assert run_url_filter(spark, ["x://a/"], [], default="block") == [
        ("a", "/", None, "block")
    ]


def test_unknown_verdict_raises(spark):
    with pytest.raises(Exception, match="allow or block, not deny"):
        run_url_filter(spark, [], [("a", "/", "deny")])


def test_digest_collisions_are_resolved_by_string_comparison():
    encoded_shard = DigestShard.encode(
        pa.array(["a/", "b/"]), np.full(2, 7, np.uint64), np.array([False, True])
    )
    probes = pa.array([b"c/", b"b/", b"a/"], pa.large_binary())
    matched_indices, is_blocked = DigestShard(
        np.frombuffer(encoded_shard, np.uint8)
    ).find(probes, np.full(3, 7, np.uint64))
    assert (matched_indices.tolist(), is_blocked.tolist()) == ([1, 2], [True, False])
