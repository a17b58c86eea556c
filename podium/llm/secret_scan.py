"""Incrementally scan all document versions for secrets, processing each distinct text once per rule version.

Texts are content-addressed by SHA-256 (``blob``). The ledger is a Parquet directory recording which rule versions
have scanned each blob and where they matched; it stores no text. A run scans only the (blob, rule version) pairs
missing from the ledger, appends the results, and joins the findings back to every path with that blob.

Ledger rows are self-contained and duplicates are harmless, so an interrupted run can safely be retried.
"""

import secrets
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    encode,
    flatten,
    inline,
    inline_outer,
    isnull,
    lead,
    left,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from podium.functions.text import digest
from podium.llm.expressions import gaps_and_matches, let, coalesce_empty
from podium.llm.secret_rules import RULES, SecretRule
from podium.sources import files
from podium.sources.scratch import materialize, resolve_output_folder

LEDGER_SCHEMA = (
    "blob binary, rule_versions array<bigint>, "
    "findings array<struct<rule_version: bigint, kind: string, start: bigint, secret_start: bigint, end: bigint>>"
)


def scan_secrets(
    docs: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Return each row's ``key_cols``, such as path and revision, and the ``findings`` in its ``text``.

    Findings are (start, rule_no, kind, secret_start, end), sorted by start and then by the order of ``rules``.
    Offsets are zero-based code points with exclusive ends, and findings from different rules may overlap. Keys may
    be null or duplicated. Without ``ledger_dir`` the ledger is temporary, so every distinct text is scanned.
    """
    path_blobs, findings = _update_and_query_ledger(docs, key_cols, ledger_dir, rules)
    finding = struct("start", "rule_no", "kind", "secret_start", "end")
    per_blob = materialize(
        findings.groupBy("blob").agg(
            sort_array(collect_list(finding)).alias("findings")
        )
    )
    joined = path_blobs.join(per_blob, "blob", "left")
    return joined.select("path.*", coalesce("findings", array()).alias("findings"))


def redact_secrets(
    docs: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Return all rows of ``docs``, replacing each secret that ``scan_secrets`` finds in ``text`` with ``mask``.

    Prefixes such as ``password=`` are preserved. Overlapping secrets are merged into one mask. Null text stays null.
    """
    path_blobs, findings = _update_and_query_ledger(docs, key_cols, ledger_dir, rules)
    # Join on the path hash as well as the blob to spread duplicate texts across tasks and avoid skew.
    paths = path_blobs.select("blob", xxhash64("path").alias("holder")).distinct()
    spans = materialize(
        paths.join(materialize(_find_unredacted_spans(findings)), "blob")
    )
    rows = docs.select(struct("*").alias("row"), *_blob_and_key_hashes(key_cols)).join(
        spans, ["blob", "holder"], "left"
    )
    text = col("row.text")
    redacted = when(isnull("stretches"), text).otherwise(_mask_secrets(text, mask))
    return rows.select(col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger (one row per scanned blob per run), or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, ledger_dir):
        return (
            spark.range(0)
            .select(lit(None).cast(f"struct<{LEDGER_SCHEMA}>").alias("row"))
            .select("row.*")
        )
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)


def _update_and_query_ledger(
    docs: DataFrame,
    key_cols: Sequence[str],
    ledger_dir: str | None,
    rules: Sequence[SecretRule],
) -> tuple[DataFrame, DataFrame]:
    """Update the ledger, then return the (path, blob) of every row and the findings for the current rules."""
    spark = docs.sparkSession
    ledger_dir = resolve_output_folder(spark, ledger_dir)
    versions = lit([rule.version for rule in rules]).cast("array<bigint>")
    path_blobs = materialize(
        docs.select(struct(*key_cols).alias("path"), _blob_and_key_hashes(key_cols)[0])
    )

    scanned = (
        read_ledger(spark, ledger_dir)
        .groupBy("blob")
        .agg(flatten(collect_set("rule_versions")).alias("seen"))
    )
    pending = materialize(
        path_blobs.groupBy("blob")
        .agg(F.min(xxhash64("path")).alias("holder"))
        .join(scanned, "blob", "left")
        .select(
            "blob",
            "holder",
            coalesce(array_except(versions, "seen"), versions).alias("rule_versions"),
        )
        .filter(size("rule_versions") > 0)
    )
    if not pending.isEmpty():
        blobs = docs.select("text", *_blob_and_key_hashes(key_cols)).join(
            pending, ["blob", "holder"]
        )
        # Use a unique attempt id so this write does not commit files left behind by an interrupted one.
        write_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        _scan_blobs(blobs, rules).write.mode("append").options(**write_options).parquet(
            ledger_dir
        )

    findings = (
        read_ledger(spark, ledger_dir)
        .select("blob", inline("findings"))
        .withColumn("rule_no", array_position(versions, col("rule_version")))
        .filter(col("rule_no") > 0)
        .repartition("blob")
        .distinct()
    )
    return path_blobs, findings


def _blob_and_key_hashes(key_cols: Sequence[str]) -> list[Column]:
    return [
        digest(coalesce_empty("text")).alias("blob"),
        xxhash64(struct(*key_cols)).alias("holder"),
    ]


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan ``blobs`` (blob, text, rule_versions) with only each row's listed rule versions and return ledger rows."""
    matches = flatten(array_compact(array(*map(_match_and_gap_lengths, rules))))
    window = Window.partitionBy("blob", "rule_version").orderBy("match_no")
    end = col("end")
    finding = struct(
        "rule_version",
        "kind",
        (end - col("length")).alias("start"),
        (end - col("secret_length")).alias("secret_start"),
        end,
    )
    return (
        blobs.select("blob", "rule_versions", inline_outer(matches))
        .repartition("blob")
        .distinct()
        .withColumn("end", F.sum(col("gap") + col("length")).over(window))
        .groupBy("blob", "rule_versions")
        .agg(collect_list(when(col("long_enough"), finding)).alias("findings"))
    )


def _match_and_gap_lengths(rule: SecretRule) -> Column:
    """Return the length of each match and its preceding gap, or null if the rule is not pending or has no matches."""
    text = col("text")
    version = lit(rule.version).cast("bigint")
    has_marker = (
        reduce(or_, map(text.contains, rule.markers)) if rule.markers else lit(True)
    )
    lengths = transform(
        gaps_and_matches(text, lit(rule.pattern), secret=1),
        lambda segment, index: struct(
            version.alias("rule_version"),
            lit(rule.kind).alias("kind"),
            index.alias("match_no"),
            length(segment["gap"]).alias("gap"),
            length(segment["match"]).alias("length"),
            length(segment["secret"]).alias("secret_length"),
            (length(segment["secret"]) >= rule.min_length).alias("long_enough"),
        ),
    )
    return when(
        array_contains("rule_versions", version)
        & has_marker
        & text.rlike(rule.pattern),
        lengths,
    )


def _find_unredacted_spans(findings: DataFrame) -> DataFrame:
    """Return each blob's first secret offset (``head``) and the span after each secret; the last has a null end."""
    window = Window.partitionBy("blob").orderBy("secret_start", "rule_no")
    start, end = col("start"), col("end")
    is_valid_span = end.isNull() | (start <= end)
    return (
        findings.select(
            "blob",
            "secret_start",
            F.max("end").over(window).alias("start"),
            lead("secret_start").over(window).alias("end"),
        )
        .groupBy("blob")
        .agg(
            F.min("secret_start").alias("head"),
            sort_array(collect_list(when(is_valid_span, struct(start, end)))).alias(
                "stretches"
            ),
        )
    )


def _mask_secrets(text: Column, mask: str) -> Column:
    """Replace secrets with ``mask``. Slicing uses UTF-32, where code point lookup is O(1) instead of UTF-8's O(n)."""

    def prepend_mask(utf32: Column, span: Column) -> Column:
        n_bytes = coalesce(4 * span["end"], length(utf32)) - 4 * span["start"]
        span_bytes = substring(
            utf32, (4 * span["start"] + 1).cast("int"), n_bytes.cast("int")
        )
        return decode(concat(encode(lit(mask), "UTF-32"), span_bytes), "UTF-32")

    tail = let(
        encode(text, "UTF-32"),
        lambda utf32: transform("stretches", lambda span: prepend_mask(utf32, span)),
    )
    return concat(left(text, col("head").cast("int")), array_join(tail, ""))
