"""Build a trigram inverted index and translate regular expressions into Boolean trigram queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012): ``api_?key`` can only match a text that
contains ``api AND pik AND ike AND key`` or ``api AND pi_ AND i_k AND _ke AND key``. Postings are bitmaps of 64
documents, so a query takes a few bitwise operations per bitmap. Everything runs as built-in Spark expressions.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.ids import id_bit, id_block

_MAX_EXACT_STRINGS = 12
# Java and Python differ on nested and intersected character classes, vertical whitespace and Unicode case folding.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|&&|\\v|\(\?[a-z]*u")


@dataclass(frozen=True)
class Query:
    """A Boolean query over trigrams and subqueries, combined with AND if ``needs_all`` is true and OR otherwise."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def evaluate(self, get_postings: Callable[[str], Column]) -> Column:
        """Combine the bitmaps that ``get_postings`` returns for each trigram."""
        bitmaps = (
            get_postings(part) if isinstance(part, str) else part.evaluate(get_postings)
            for part in self.parts
        )
        return reduce(
            lambda left, right: (
                left.bitwiseAND(right) if self.needs_all else left.bitwiseOR(right)
            ),
            bitmaps,
        )

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by this query and its subqueries."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


def _all_of(parts: Iterable[Query | str | None]) -> Query | None:
    operands = tuple(dict.fromkeys(part for part in parts if part))
    return Query(True, operands) if operands else None


def _any_of(parts: Iterable[Query | None]) -> Query | None:
    operands = tuple(dict.fromkeys(parts))
    return Query(False, operands) if all(operands) else None


def _strings_to_query(exact_strings: set[str]) -> Query | None:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(exact_strings)
    )


def _as_query(known: set[str] | Query | None) -> Query | None:
    return _strings_to_query(known) if isinstance(known, set) else known


def _expand_character_class(members: Sequence[tuple]) -> set[str] | None:
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return None
    ranges = [
        value if opcode is syntax.RANGE else (value, value) for opcode, value in members
    ]
    if any(last > 0x7F for _, last in ranges):
        return None
    return {
        chr(code_point).lower()
        for first, last in ranges
        for code_point in range(first, last + 1)
    }


def _analyze_element(opcode, value) -> set[str] | Query | None:
    """Return the exact strings a regex element can match, a query its matches satisfy, or None if unconstrained."""
    if opcode in (syntax.LITERAL, syntax.IN):
        return _expand_character_class(
            value if opcode is syntax.IN else [(opcode, value)]
        )
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.BRANCH:
        branches = [_analyze_sequence(branch) for branch in value[1]]
        is_exact = all(isinstance(branch, set) for branch in branches)
        return set().union(*branches) if is_exact else _any_of(map(_as_query, branches))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        body_info = _analyze_sequence(body)
        if min_repeats:
            return _as_query(body_info)
        return (
            body_info | {""}
            if max_repeats == 1 and isinstance(body_info, set)
            else None
        )
    return None


def _analyze_sequence(elements: Iterable[tuple]) -> set[str] | Query | None:
    required, exact_strings = [], {""}
    for opcode, value in elements:
        element_info = _analyze_element(opcode, value)
        if (
            isinstance(element_info, set)
            and len(exact_strings) * len(element_info) <= _MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in element_info
            }
        elif isinstance(element_info, set) and len(element_info) <= _MAX_EXACT_STRINGS:
            required, exact_strings = [
                *required,
                _strings_to_query(exact_strings),
            ], element_info
        else:
            required, exact_strings = [
                *required,
                _strings_to_query(exact_strings),
                _as_query(element_info),
            ], {""}
    return (
        _all_of([*required, _strings_to_query(exact_strings)])
        if required
        else exact_strings
    )


def build_trigram_query(pattern: str) -> Query | None:
    """Return a query satisfied by every text that matches ``pattern``, or None if no trigram is required."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return None
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return None


def build_trigram_index(docs_df: DataFrame) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``bits``) for every byte trigram of the lowercased texts.

    The DataFrame is lazy and Spark pushes filters on ``trigram`` below the shuffle, so queries compute only the
    postings they need. Rows with a null ``doc_id`` are not indexed.
    """
    lowercased_df = docs_df.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.lower("text").cast("binary").alias("bytes")
    )
    positions = F.when(
        F.length("bytes") >= 3, F.sequence(F.lit(1), F.length("bytes") - 2)
    )
    return (
        lowercased_df.withColumn("place", F.explode(positions))
        .select(
            "doc_id",
            F.substring("bytes", F.col("place"), F.lit(3))
            .cast("string")
            .alias("trigram"),
        )
        .groupBy("trigram", id_block("doc_id").alias("block"))
        .agg(F.bit_or(id_bit("doc_id")).alias("bits"))
    )


def write_trigram_index(docs_df: DataFrame, directory: str) -> DataFrame:
    """Write the full index to a new directory, sorted so that later queries can skip unrelated trigrams."""
    index_df = build_trigram_index(docs_df).filter(F.is_valid_utf8("trigram"))
    index_df.sortWithinPartitions("trigram", "block").write.parquet(directory)
    return docs_df.sparkSession.read.schema(index_df.schema).parquet(directory)


def candidates(index_df: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``bitmaps`` of candidate documents, one per query, for each ``block`` with at least one candidate."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "bits"))).alias(
        "postings"
    )
    bitmaps = [
        query.evaluate(lambda trigram: F.zeroifnull(F.col("postings")[trigram]))
        for query in queries
    ]
    return (
        index_df.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings)
        .select("block", F.array(*bitmaps).alias("bitmaps"))
        .filter(F.exists("bitmaps", lambda bits: bits != 0))
    )
