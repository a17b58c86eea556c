"""Find licence notices with ordered signature rules.

Text is tokenized into words: runs of digits, letters and non-ASCII characters, with A to Z lowercased. A single
set intersection finds its keywords, and a rule is evaluated only if all its keywords are present, so most texts
skip rule matching entirely. Only the detections are shuffled, to resolve overlaps.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    forall,
    from_json,
    inline_outer,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_like,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from podium.functions.text import ascii_lower
from podium.llm.expressions import gaps_and_matches, let, coalesce_empty
from podium.llm.license_rules import LicenseRule, standard_rules

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_SCHEMA = "rule_no: int, label: string, pattern: string, keywords: array<string>, priority: int, is_base: boolean"
_ROW_KEY = ("doc_id", "n_words", "row_no")


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Return (doc_id, n_words, detections) for each row of ``docs`` (doc_id, text), even with null or duplicate ids.

    Detections are sorted (start, end, rule_no, label, priority, is_base, suppressed) structs; positions are 0-based
    word offsets with exclusive ends. A detection is suppressed if it overlaps one of higher priority or is contained
    in one of equal priority. Ties on the same span go to the earlier rule.
    """
    rules = rules or standard_rules()
    keywords = split(
        lit(" ".join(sorted({word for rule in rules for word in rule.keywords}))), " "
    )
    match_window = Window.partitionBy(*_ROW_KEY, "rule_no").orderBy("match_no")
    detection = struct(
        "start", "end", "rule_no", "label", "priority", "is_base", "suppressed"
    )
    return (
        docs.select(
            "doc_id",
            regexp_extract_all(ascii_lower(coalesce_empty("text")), lit(WORD), 0).alias(
                "words"
            ),
        )
        .withColumns(
            {
                "n_words": size("words").cast("bigint"),
                "present": array_intersect("words", keywords),
            }
        )
        .withColumn("row_no", monotonically_increasing_id())
        .select(*_ROW_KEY, inline_outer(when(size("present") > 0, _match_rules(rules))))
        # row_no can change when a task is retried, so it must not be part of the partition key.
        .repartition("doc_id", "n_words")
        .withColumn("end", F.sum(col("gap") + col("length")).over(match_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn(
            "suppressed", _is_suppressed(sorted({rule.priority for rule in rules}))
        )
        .groupBy(*_ROW_KEY)
        .agg(
            sort_array(collect_list(when(isnotnull("rule_no"), detection))).alias(
                "detections"
            )
        )
        .drop("row_no")
    )


def _match_rules(rules: Sequence[LicenseRule]) -> Column:
    """Match rules whose keywords are ``present``, with each length and gap from the rule's previous match in words."""
    rule_records = [
        asdict(rule) | {"rule_no": i, "pattern": f" (?:{rule.pattern})(?= )"}
        for i, rule in enumerate(rules)
    ]
    candidate_rules = F.filter(
        from_json(lit(json.dumps(rule_records)), f"array<struct<{_RULE_SCHEMA}>>"),
        lambda rule: forall(
            rule["keywords"], lambda word: array_contains("present", word)
        ),
    )

    def match_rule(text: Column, rule: Column) -> Column:
        return transform(
            gaps_and_matches(text, rule["pattern"]),
            lambda segment, index: struct(
                *(
                    rule[name].alias(name)
                    for name in ("rule_no", "label", "priority", "is_base")
                ),
                index.alias("match_no"),
                _count_spaces(segment["gap"]).alias("gap"),
                _count_spaces(segment["match"]).alias("length"),
            ),
        )

    def match_candidate_rules(text: Column) -> Column:
        matching_rules = F.filter(
            candidate_rules, lambda rule: regexp_like(text, rule["pattern"])
        )
        return flatten(transform(matching_rules, lambda rule: match_rule(text, rule)))

    return let(
        concat(lit(" "), array_join("words", " "), lit(" ")), match_candidate_rules
    )


def _count_spaces(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(" ")))


def _is_suppressed(priorities: Sequence[int]) -> Column:
    """Flag suppressed detections, using running min/max windows in both directions to avoid pairwise comparison."""
    start = col("start")
    end = col("end")
    priority = col("priority")
    preceding = Window.partitionBy(*_ROW_KEY).orderBy(start, end.desc(), "rule_no")
    following = Window.partitionBy(*_ROW_KEY).orderBy(
        start.desc(), end, desc("rule_no")
    )
    preceding, following = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (preceding, following)
    )

    def is_suppressed_at(level: int) -> Column:
        is_contained = F.max(when(priority == level, end)).over(preceding) >= end
        overlaps_preceding = F.max(when(priority > level, end)).over(preceding) > start
        overlaps_following = F.min(when(priority > level, start)).over(following) < end
        return when(
            priority == level, is_contained | overlaps_preceding | overlaps_following
        )

    return coalesce(*map(is_suppressed_at, priorities), lit(False))
