"""All credentials in this module are synthetic test data."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searchlens.llm import queries
from searchlens.llm.secrets import BASE_RULES, RULES, Rule, find_secrets, redact_secrets
from searchlens.llm.trigrams import (
    Query,
    candidates,
    build_trigram_query,
    write_trigram_index,
)
from tests.llm.support import (
    INTERNAL_COLUMN_NAMES,
    documents,
    make_edge_case_documents,
    physical_plan,
    read_table_rows,
)
from tests.support import settings as session_settings
from tests.support import collect_sorted_rows

FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP" * 2
PATTERNS = [
    RULES[0].pattern,
    RULES[1].pattern,
    "ab(cd|e+f|)ghi",
    "(abc)+x?[yz]w",
    "a(bcd)*efg",
]
SECRET_EDGE_CASES = [
    f'😀é Token = "{FAKE_HEX_SECRET}" and API_KEY:{FAKE_ACCESS_KEY}',
    "token: secret: abcdefghij, passwd=1234567, password'  =  '12345678'",
    f"{FAKE_HEX_SECRET[:31]} {FAKE_HEX_SECRET}0 {FAKE_ACCESS_KEY[:15]} toKen=abcdefghij",
    "see https://user:madeup@example.org and ghp_" + "x" * 20,
    "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----",
    f"{FAKE_HEX_SECRET} " * 3_000,
]


def reference_spans(text: str | None, rules=RULES, whole=()) -> list[tuple]:
    return sorted(
        (
            match.start(0 if rule.kind in whole else rule.group),
            rule_index,
            match.end(rule.group),
            rule.kind,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def holds(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        holds(subquery, text) for subquery in query.parts
    )


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert holds(
        build_trigram_query(pattern),
        data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True)),
    )


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{32,}", "abc|de", "(abc)?", r"\p{L}abc", "(?iu)secret", "[a[b]]cde"],
)
def test_patterns_without_guaranteed_trigrams_have_no_query(pattern):
    assert build_trigram_query(pattern) is None


def test_stored_index_returns_candidates_for_regex_verification(spark, tmp_path):
    docs_df = documents(
        spark,
        [(0, "my API_KEY=12345678"), (1, "api key"), (2, "é apikey"), (70, "nothing")],
    )
    index = write_trigram_index(docs_df, str(tmp_path / "index"))
    assert collect_sorted_rows(
        candidates(index, [build_trigram_query("api_?key")])
    ) == [(0, [0b101])]
    secrets_df = find_secrets(docs_df, BASE_RULES[:1], index)
    assert [
        len(spans) for _, spans in collect_sorted_rows(secrets_df, "doc_id", "secrets")
    ] == [1, 0, 0, 0]


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_spans_match_full_scan_on_edge_cases(spark, broadcast_bytes):
    rng = random.Random(0)
    fragments = [
        "token",
        "SECRET",
        "=",
        ": ",
        '"',
        "AKIA",
        "ABCDEFGH",
        FAKE_HEX_SECRET[:16],
        " ",
        "é",
        "\n",
    ]
    random_texts = ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    rows = [
        *make_edge_case_documents()[0],
        *enumerate(SECRET_EDGE_CASES + random_texts, 100),
        (None, SECRET_EDGE_CASES[0]),
        (100, "same id, no secret"),
    ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        secrets_df = find_secrets(documents(spark, rows))
        result = secrets_df.toArrow().to_pylist()
    assert not re.search("Python|Pandas|Arrow", physical_plan(secrets_df))
    assert len(result) == len(rows)
    for row in result:
        assert [tuple(span.values()) for span in row["secrets"]] == reference_spans(
            row["text"]
        )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    docs_df = documents(
        spark,
        [
            (1, SECRET_EDGE_CASES[0]),
            (2, f"token=xx{FAKE_HEX_SECRET}yy {FAKE_HEX_SECRET}"),
            (3, "clean"),
            (4, None),
            (5, ""),
        ],
    )
    redacted_df = redact_secrets(docs_df, mark="#")
    assert redacted_df.columns == docs_df.columns and collect_sorted_rows(
        redacted_df, *INTERNAL_COLUMN_NAMES
    ) == collect_sorted_rows(docs_df, *INTERNAL_COLUMN_NAMES)
    expected_texts = ['😀é Token = "#" and API_KEY:#', "token=# #", "clean", None, ""]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(expected_texts, 1)
    )


def test_redacts_long_checksum_list_and_preserves_other_characters(spark):
    template = "\ufeff😀é {0}\ufeff\x00\n" * 100_000
    redacted_df = redact_secrets(
        documents(spark, [(1, template.format(FAKE_HEX_SECRET))]),
        BASE_RULES[2:],
        mark="#",
    )
    assert redacted_df.first().text == template.format("#")


def test_redacts_jwt_after_many_partial_matches(spark):
    prefix = "-eyJ0" * 100_000 + "-"
    token = f"eyJ{'madeup' * 20_000}.eyJmadeupmadeup.madeupmadeup"
    assert (
        redact_secrets(documents(spark, [(1, prefix + token)]), mark="#").first().text
        == prefix + "#"
    )


@pytest.mark.parametrize("rules", [BASE_RULES, [Rule("digits", r"\d+")]])
def test_redacting_empty_input_returns_no_rows(spark, rules):
    assert redact_secrets(documents(spark, []), rules).isEmpty()


def test_secret_spans_query_returns_spans_and_digests(spark, medium_tables):
    expected = []
    for doc_id, text in read_table_rows(medium_tables, "documents", "doc_id", "text"):
        spans_per_rule_set = (
            reference_spans(text, rules, whole=["assign"])
            for rules in (BASE_RULES, RULES)
        )
        base_spans, all_spans = (
            [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
            for spans in spans_per_rule_set
        )
        counts = [
            sum(span.startswith(kind) for span in base_spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(",".join(base_spans).encode()).hexdigest(),
                ",".join(all_spans),
            )
        )
    assert collect_sorted_rows(queries.secret_spans(spark, medium_tables)) == sorted(
        expected
    )


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark, tmp_path):
    rows = [
        (1, f'😀 Token = "{FAKE_HEX_SECRET}"'),
        (2, "password = 1234567"),
        (3, f"passwd:short API_KEY={FAKE_ACCESS_KEY}"),
        (4, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = ["assign:2:43,hex:11:43", "", "assign:13:37,access:21:37", ""]
    assert collect_sorted_rows(
        queries.secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    ) == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(expected_spans, 1)
    ]
