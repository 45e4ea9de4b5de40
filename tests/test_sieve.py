"""Tests for Bloom filters and the sparse join that uses them."""

import pytest

from nightledger.limits import BROADCAST_BYTES, BLOOM_FILTER_WORDS
from nightledger.operators.sieve import BloomFilter, join_with_bloom_filter
from nightledger.operators.skew import Lookup
from tests.comparing import to_multiset
from tests.support import create_session


@pytest.mark.parametrize(
    ("words", "wrong_share"), [(1_000_000, 0.005), (100, 0.1), (1, 1.0)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, words, wrong_share
):
    df = (
        create_session(spark, {BLOOM_FILTER_WORDS.setting: words})
        .range(50_000)
        .selectExpr("id", "'own' AS _HASH")
    )
    bloom_filter = BloomFilter(df.filter("id < 1000").select("id"), 1_000)
    candidates_df = bloom_filter.passing(df, "id")
    rejected_df = bloom_filter.failing(df, "id")
    assert rejected_df.filter("id < 1000").isEmpty()
    assert to_multiset(candidates_df.union(rejected_df)) == to_multiset(df)
    assert candidates_df.count() - 1_000 <= wrong_share * 49_000


@pytest.mark.parametrize("how", ["left", "inner"])
def test_bloom_filter_join_matches_standard_join_with_hot_and_null_keys(
    large_plans, how
):
    df = large_plans.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    df = df.selectExpr("*", "'own' AS _salt", "'own' AS _copy")
    lookup_df = large_plans.range(50).selectExpr("id AS listed", "-id AS value")
    joined_df = join_with_bloom_filter(
        df, "key", Lookup.stored(lookup_df, "listed"), ["id"], how
    )
    assert to_multiset(joined_df) == to_multiset(
        df.join(lookup_df, df["key"] == lookup_df["listed"], how)
    )


def test_lookup_exceeding_byte_limit_is_not_broadcast(spark):
    df = create_session(spark, {BROADCAST_BYTES.setting: 50_000}).range(1_000)
    assert Lookup.stored(df, "id").is_small
    assert not Lookup.stored(
        df.selectExpr("id", "sha2(string(id), 512) AS wide"), "id"
    ).is_small
