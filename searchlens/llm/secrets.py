"""Detect and redact credentials using only built-in Spark expressions.

A trigram index prefilters the documents for each rule, so its regex runs only on candidates. A rule without required
trigrams, such as the one for hexadecimal keys, runs on every document.
"""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.arrays import evaluate_once, prefix_scan
from searchlens.llm.ids import id_bit, id_block, unused_column_name
from searchlens.llm.trigrams import candidates, build_trigram_index, build_trigram_query
from searchlens.sources.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. ``pattern`` is a Java regex that must not match the empty string.

    The secret is capture group ``group``, which must end where the match ends. Non-overlapping matches are found left
    to right, then those whose secret is shorter than ``min_length`` characters are dropped. A span covers only the
    secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("service_token", r"\b(?:gh[opsu]_|xox[bp]-)[A-Za-z0-9-]{20,}"),
    # Stop the header where another could begin; otherwise every failed match attempt would scan to the end of the text.
    Rule("web_token", r"\beyJ(?:(?!-eyJ)[\w-]){8,}+\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", 1),
)
# Redaction masks only the value of an assignment, while audit spans cover the whole assignment, including its name.
AUDIT_RULES = tuple(replace(rule, whole_match=rule in BASE_RULES) for rule in RULES)

_SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"


def _find_rule_spans(text: Column, rule: Rule, rule_index: int) -> Column:
    """Return a rule's spans. Spark exposes no match offsets, so they are prefix sums of gap and match lengths."""
    pattern = F.lit(rule.pattern)
    deltas = F.zip_with(
        F.split(text, pattern),
        F.regexp_extract_all(text, pattern, 0),
        lambda gap, match: F.length(gap) + F.zeroifnull(F.length(match)),
    )

    def get_group_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all(text, pattern, group), lambda match: F.length(match)
        )

    sizes = F.transform(
        get_group_lengths(rule.group),
        lambda size: F.when(size >= rule.min_length, size),
    )
    if rule.whole_match and rule.group:
        sizes = F.zip_with(
            sizes,
            get_group_lengths(0),
            lambda size, match_size: F.when(size.isNotNull(), match_size),
        )
    spans = F.zip_with(
        prefix_scan(deltas),
        sizes,
        lambda end, size: F.struct(
            end - size, F.lit(rule_index), end, F.lit(rule.kind)
        ),
    )
    return F.filter(spans.cast(_SPANS_TYPE), lambda span: span["start"].isNotNull())


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    name: str = "secrets",
) -> DataFrame:
    """Add an array column of secret spans, sorted by ``start`` and then by ``rule``, the position in ``rules``.

    ``start`` and ``end`` are zero-based code point offsets, end exclusive. Secrets of different kinds may overlap.
    ``index`` is a stored trigram index of the same documents; if omitted, the required postings are built on the fly.

    Rows are scanned independently, even with duplicate or null ids. Null or empty text has no secrets. An existing
    column called ``name`` is replaced.
    """
    queries = {
        rule: query for rule in rules if (query := build_trigram_query(rule.pattern))
    }
    block_col = unused_column_name(docs, "_block")
    bitmaps_col = unused_column_name(docs, "_bitmaps")
    if queries:
        candidate_blocks = candidates(
            build_trigram_index(docs) if index is None else index,
            list(queries.values()),
        )
        candidate_blocks = materialize(
            candidate_blocks.toDF(block_col, bitmaps_col), "candidates"
        )
        docs = docs.join(
            candidate_blocks, id_block("doc_id") == F.col(block_col), "left"
        )

    def is_candidate(rule: Rule) -> Column:
        if rule not in queries:
            return F.lit(True)
        bits = F.zeroifnull(F.get(bitmaps_col, list(queries).index(rule)))
        return F.col("doc_id").isNull() | (bits.bitwiseAND(id_bit("doc_id")) != 0)

    text = F.col("text")
    empty_spans = F.array().cast(_SPANS_TYPE)
    rule_spans = [
        F.when(
            is_candidate(rule) & text.rlike(rule.pattern),
            _find_rule_spans(text, rule, i),
        ).otherwise(empty_spans)
        for i, rule in enumerate(rules)
    ]
    return docs.withColumn(name, F.sort_array(F.concat(empty_spans, *rule_spans))).drop(
        block_col, bitmaps_col
    )


def _redact_spans(text: Column, spans: Column, mark: str) -> Column:
    """Replace spans with ``mark``. Spark scans a string to find a character, so slice fixed-width UTF-32 instead."""

    def redact(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Decoding strips a leading byte order mark, so prepend one to preserve any in the text itself.
            with_bom = F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                F.substring(utf32, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(with_bom, "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.zeroifnull(F.get(max_ends, i - 1))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), F.lit(mark)),
            )

        return F.concat_ws(
            "",
            F.transform(spans, build_segment),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    ends = prefix_scan(spans["end"], F.greatest)
    return evaluate_once(
        F.encode(text, "UTF-32"),
        lambda utf32: evaluate_once(ends, lambda max_ends: redact(utf32, max_ends)),
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mark: str = "<SECRET>"
) -> DataFrame:
    """Replace each secret with ``mark``, merging overlapping secrets. All rows and columns are preserved."""
    spans_col = unused_column_name(docs, "_secrets")
    spans, text = F.col(spans_col), F.col("text")
    redacted = F.when(F.size(spans) > 0, _redact_spans(text, spans, mark)).otherwise(
        text
    )
    return (
        find_secrets(docs, rules, name=spans_col)
        .withColumn("text", redacted)
        .drop(spans_col)
    )
