"""Allow and block rules for URLs, applied through a Bloom filter cascade instead of a join."""

from __future__ import annotations

import uuid
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    from_json,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    sequence,
    struct,
    substr,
    substring_index,
    transform,
    translate,
)

from reelrank.functions.arrays import list_lengths, to_list_array
from reelrank.llm.batches import map_column, sanitize_text_column, with_struct_fields
from reelrank.llm.bloom_cascade import MAX_BYTES, BloomCascade
from reelrank.llm.words import sum_per_list
from reelrank.validation import require_columns

VERDICTS = ("allow", "block")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _build_rule_key(verdict: Column, host: Column, path: Column) -> Column:
    return concat(verdict, lit(" "), host, path)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add `host` and `path` parsed from `url`; both are empty if it is null or has no `://`.

    The host extends from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path
    extends from there to the next `?` or `#`.
    """
    host, path = (
        regexp_extract(sanitize_text_column(pages, "url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": _lower_ascii(host), "path": path})


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    require_columns(rules, ["verdict", "host", "path"], "rules")
    host = _lower_ascii(sanitize_text_column(rules, "host"))
    path = sanitize_text_column(rules, "path")
    normalized = rules.select("verdict", host.alias("host"), path.alias("path"))
    is_well_formed = (
        "host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    )
    return normalized.where(col("verdict").isin(*VERDICTS)).where(is_well_formed)


def _host_suffixes(rules: DataFrame) -> Column:
    """Return a row's host and parent domains, up to the maximum label count of any rule's host."""
    num_labels = expr("size(split(host, '[.]'))")
    max_labels = rules.select(F.max(num_labels)).first()[0] or 1
    return transform(
        sequence(lit(1), least(num_labels, lit(max_labels))),
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )


def _candidate_rule_keys(rules: DataFrame, hosts: Column) -> Column:
    """Return the rule keys that could match a row's path, for each of its matched `hosts`.

    Only path prefixes with the same length as some rule's path are looked up. There are at most two
    distinct (verdict, length) specs per character of the longest rule path.
    """
    specs_df = rules.selectExpr(
        "to_json(collect_set(struct(verdict, length(path) AS length)))"
    )
    specs = from_json(
        lit(specs_df.first()[0]), "array<struct<verdict: string, length: int>>"
    )

    def build_host_keys(host: Column) -> Column:
        applicable = F.filter(
            specs, lambda spec: spec["length"] <= octet_length("path")
        )
        return transform(
            applicable,
            lambda spec: _build_rule_key(
                spec["verdict"], host, left("path", spec["length"])
            ),
        )

    return flatten(transform(hosts, build_host_keys))


def _with_matching_keys(
    pages: DataFrame,
    output_col: str,
    keys: Column,
    lookup_df: DataFrame,
    max_bytes: int,
) -> DataFrame:
    """Add `output_col` with each page's `keys` that appear in the single-column `lookup_df`.

    Membership is tested with a Bloom filter cascade built over the keys of all pages.
    """
    # Spark cannot always plan an Arrow UDF whose argument contains nested lambdas.
    keyed_df = with_struct_fields(pages, struct(keys.alias(output_col)))
    all_keys = keyed_df.select(explode(output_col).alias("key"))
    cascade = BloomCascade.build(lookup_df.toDF("key"), all_keys, max_bytes)

    def filter_keys(key_lists: pa.Array) -> pa.Array:
        candidates = key_lists.flatten()
        is_match = cascade.holds(candidates)
        return to_list_array(
            candidates.filter(is_match), sum_per_list(is_match, list_lengths(key_lists))
        )

    matched_keys = map_column(filter_keys, col(output_col), "array<string>")
    return with_struct_fields(keyed_df, struct(matched_keys.alias(output_col)))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add `host`, `path`, the matched `rule` and the `verdict` to a DataFrame with a `url` column.

    `rules` has columns verdict (allow or block), host and path. A rule matches its host and all
    subdomains when its path is a prefix of the URL's. Precedence goes to the longest rule, then the
    longer host, then block. `rule` is the winning rule's host and path; if no rule matches, it is
    null and the verdict is `default`.

    A first cascade finds the hosts that have rules, and only pages on those hosts look up paths in
    a second. Both are built over all keys that these pages look up, so verdicts are exact and the
    pages are never shuffled, regardless of rule count or host skew. `pages` is evaluated more than
    once and must be deterministic.

    A null URL matches no rule, and duplicate rows get the same verdict. A null rule path is treated
    as empty. Rules with an empty or malformed host, an unknown verdict, or a non-empty path that
    does not start with `/` are ignored. Existing columns with the four output names are
    overwritten, and empty input produces empty output.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, got {default!r}")
    rules = _filter_valid_rules(rules)
    parsed_df = with_host_and_path(pages)
    tmp_col = f"_{uuid.uuid4().hex}"
    rule_keys = rules.select(_build_rule_key(*map(col, rules.columns)))
    with_hosts = _with_matching_keys(
        parsed_df, tmp_col, _host_suffixes(rules), rules.select("host"), max_bytes
    )
    with_rules = _with_matching_keys(
        with_hosts,
        tmp_col,
        _candidate_rule_keys(rules, col(tmp_col)),
        rule_keys,
        max_bytes,
    )

    def to_precedence_struct(key: Column) -> Column:
        verdict = substring_index(key, " ", 1)
        rule = substr(key, length(verdict) + 2)
        host_length = length(substring_index(rule, "/", 1))
        return struct(
            length(rule), host_length, verdict.alias("verdict"), rule.alias("rule")
        )

    best_match = array_max(transform(tmp_col, to_precedence_struct))
    verdict = coalesce(best_match["verdict"], lit(default))
    decision = struct(best_match["rule"].alias("rule"), verdict.alias("verdict"))
    return with_struct_fields(with_rules, decision).drop(tmp_col)
