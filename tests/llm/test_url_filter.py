"""Test URL filtering against a brute-force reference and the Bloom cascade against exact membership. URLs are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from nightledger.llm import bloom_cascade
from nightledger.llm.bloom_cascade import Cascade
from nightledger.llm.url_filter import apply_url_rules
from tests.comparing import to_multiset
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    tokenize_lowercase,
    add_conflicting_columns,
)
from tests.support import table

RULE_SCHEMA = "verdict string, host string, path string"


def compute_reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        ("".join(tokenize_lowercase(url_match[1], "(?s).")), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


@pytest.mark.parametrize(
    ("mistakes", "least_levels"), [(bloom_cascade.MISTAKES_PER_KEY, 2), (0.5, 6)]
)
def test_cascade_is_exact_on_universe_and_smaller_than_keys(
    spark, monkeypatch, mistakes, least_levels
):
    monkeypatch.setattr(bloom_cascade, "MISTAKES_PER_KEY", mistakes)
    universe_df = spark.range(200_000).selectExpr("'key ' || id % 150000 AS key")
    cascade = Cascade.build(
        spark.range(-999, 150_000, 37).selectExpr("'key ' || id AS key"), universe_df
    )
    key_ids = [-999, -962, *range(150_000)]
    assert cascade.contains(
        pa.array(f"key {key_id}" for key_id in key_ids)
    ).tolist() == [n % 37 == 0 for n in key_ids]
    assert len(cascade.levels) >= least_levels
    assert sum(level.words.nbytes for level in cascade.levels) < 3 * 150_000 / 37


def test_verdicts_match_brute_force_reference(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_labels: int, max_segments: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/xy", "/😀"], k=rng.randint(0, max_segments))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3, 2))
        for _ in range(80)
    ]
    urls = [
        f"http://{''.join(generate_host_and_path(5, 4))}{rng.choice(['', '?q=/x', '#/x'])}"
        for _ in range(3_000)
    ]
    urls += [
        None,
        None,
        "",
        "a.b/x",
        "://",
        "HTTP://A.É.AB/X",
        "x://a:80/x",
        "x://a?u=y://b/",
        "x://a\n/x\n",
    ]
    urls += [f"x://{'a.' * 50_000}b/{'x' * 100_000}"]
    pages_df = add_conflicting_columns(
        table(spark, "url string", zip(urls)), "host", "rule", "verdict"
    )
    result_df = apply_url_rules(pages_df, table(spark, RULE_SCHEMA, rules))
    assert to_multiset(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset([compute_reference_verdict(url, rules) for url in urls])
    assert_conflicting_columns_preserved(result_df)


def test_conflicting_rules_null_fields_and_max_rules_limit(spark):
    rules = [
        ("allow", "A", None),
        ("block", "a", ""),
        ("allow", "b", "/"),
        ("block", None, "/"),
        (None, "c", "/"),
    ]
    pages_df = table(
        spark,
        "url string",
        [("x://a",), ("x://b/",), ("x://b",), ("x:///",), ("x://c/",)],
    )
    result_df = apply_url_rules(
        pages_df, table(spark, RULE_SCHEMA, rules), default="block"
    ).select("rule", "verdict")
    assert result_df.collect() == [
        ("a", "block"),
        ("b/", "allow"),
        *[(None, "block")] * 3,
    ]
    with pytest.raises(ValueError, match="max_rules"):
        apply_url_rules(pages_df, table(spark, RULE_SCHEMA, rules), max_rules=2)


def test_handles_empty_inputs_and_plan_has_no_join_or_shuffle(spark, capsys):
    pages_df = table(spark, "url string", [("x://a/",)])
    rules_df = table(spark, RULE_SCHEMA, [("block", "a", "/")])
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    assert apply_url_rules(pages_df, rules_df.limit(0)).select(
        "rule", "verdict"
    ).collect() == [(None, "allow")]
    apply_url_rules(pages_df, rules_df).explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)
