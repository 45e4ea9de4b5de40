"""Allow or block URLs by host and path rules, using Bloom filter cascades instead of a join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.bloom_cascade import Cascade
from nightledger.llm.texts import lower_ascii
from nightledger.runtime import (
    configure_worker_import_path,
    materialize,
    get_unique_column_name,
)

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_rules: int = 50_000_000,
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the best matching ``rule``, and the ``verdict``.

    ``rules`` has a ``host``, a ``path`` (empty, null or starting with a slash) and a ``verdict`` ('allow' or
    'block'). A rule matches its host and all subdomains when its path is a prefix of the URL's. The longest combined
    host and path takes precedence, with ties going to the longer host. Rules with conflicting verdicts block, and
    rules without a host or verdict are ignored. If no rule matches, ``rule`` is null and the verdict is
    ``default``. URLs that are null or lack '://' get an empty host and path and match no rule.

    Each URL is expanded into candidate rule keys. One cascade, built over all candidate keys in the corpus, tests
    which are rules, and a second tests which rules block. Only the cascades are sent to executors, and together they
    take under 16 bytes per rule. To bound their size, more than ``max_rules`` rules raises ``ValueError``.
    """
    keyed_rules_df = materialize(
        rules.filter("host != '' AND verdict IN ('allow', 'block')").select(
            F.concat_ws("", lower_ascii("host"), "path").alias("key"),
            F.size(F.split("host", r"\.")).alias("labels"),
            F.coalesce(F.length("path"), F.lit(0)).alias("path_chars"),
            "verdict",
        )
    )
    rule_count, host_depths, path_lengths = keyed_rules_df.agg(
        F.count("*"), *map(F.collect_set, ("labels", "path_chars"))
    ).first()
    if rule_count > max_rules:
        raise ValueError(
            f"{rule_count} rules are more than max_rules; raise it if the executors have the memory."
        )

    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed_df = pages.withColumns({"host": lower_ascii(host), "path": path})
    candidate_keys = _candidate_rule_keys(host_depths, path_lengths)
    rule_cascade = Cascade.build(
        keyed_rules_df,
        universe=parsed_df.select(F.explode(candidate_keys).alias("key")),
    )
    blocklist_cascade = Cascade.build(
        keyed_rules_df.filter("verdict = 'block'"), universe=keyed_rules_df
    )

    def match_rules(candidates: pa.Array) -> pa.Array:
        match_indices = np.flatnonzero(rule_cascade.contains(candidates.flatten()))
        matched_rows, first_matches = np.unique(
            candidates.value_parent_indices().to_numpy()[match_indices],
            return_index=True,
        )
        best_indices = np.full(len(candidates), -1)
        best_indices[matched_rows] = match_indices[first_matches]
        rule_keys = candidates.flatten().take(
            pa.array(best_indices, mask=best_indices < 0)
        )
        verdicts = np.where(
            blocklist_cascade.contains(rule_keys.fill_null("")), "block", "allow"
        )
        return pa.record_batch(
            {
                "rule": rule_keys,
                "verdict": np.where(best_indices < 0, default, verdicts),
            }
        ).to_struct_array()

    configure_worker_import_path()
    match_udf = F.arrow_udf(match_rules, "rule string, verdict string")
    temp_col = get_unique_column_name(pages, "rule")
    # Spark can't plan a Python UDF whose argument has nested lambdas. The explode keeps them in separate plan nodes.
    result_df = parsed_df.withColumn(
        temp_col, F.explode(F.array(candidate_keys))
    ).withColumn(temp_col, match_udf(temp_col))
    return result_df.withColumns(
        {field: F.col(temp_col)[field] for field in ("rule", "verdict")}
    ).drop(temp_col)


def _candidate_rule_keys(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Return all rule keys that could match a row's ``host`` and ``path``, in order of precedence.

    Only host depths and path lengths that occur in the rules are tried, regardless of the URL's length.
    """
    host, path = F.col("host"), F.col("path")
    depths = F.filter(
        F.lit(host_depths).cast("array<int>"),
        lambda depth: depth <= F.size(F.split(host, r"\.")),
    )
    lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"), lambda length: length <= F.length(path)
    )

    def build_candidate(depth: Column, length: Column) -> Column:
        key = F.concat(
            F.call_function("substring_index", host, F.lit("."), -depth),
            F.left(path, length),
        )
        return F.struct(
            F.length(key).alias("chars"), depth.alias("depth"), key.alias("key")
        )

    candidates = F.flatten(
        F.transform(
            depths,
            lambda depth: F.transform(
                lengths, lambda length: build_candidate(depth, length)
            ),
        )
    )
    return F.sort_array(candidates, asc=False)["key"]
