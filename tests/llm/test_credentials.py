"""Tests for secret scanning and redaction. All keys, passwords and addresses are fake and grant no access."""

from __future__ import annotations

import random
import re

import pytest

from ballast.llm.credentials import (
    BASE_SECRET_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.support import assert_rows_equal, table

ACCESS = "AKIA" + "MADEUP0" * 3
HEX = "0123abcd" * 3
RANDOM_WORD = "MadeUp0/" * 5


def reference_scan(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        (assignment_pattern, re.I | re.A, 2, 6),
        (r"AKIA[A-Z0-9]+", 0, 0, 20),
        (r"[0-9a-f]+", 0, 0, 24),
    ]
    spans = [
        (*match.span(), rank)
        for rank, (pattern, flags, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text, flags)
        if len(match[group]) >= min_length
    ]
    return [
        (BASE_SECRET_KINDS[rank], start, end)
        for start, end, rank in sorted(spans, key=lambda s: (s[0], s[2]))
    ]


def test_high_confidence_spans_match_reference_scan(spark):
    rng = random.Random(0)
    # The Kelvin sign and the long s match ASCII letters only if the scan wrongly uses Unicode case folding.
    fragments = [
        "token",
        "API_KEY",
        "to\u212aen",
        "pa\u017f\u017fwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é😀",
    ]
    fragments += ["AKIA", "MADEUP00", "0123abcd"]
    texts = [
        "".join(rng.choices(fragments, [2, 1, 1, 1, 3, 2, 1, 2, 1, 1, 2, 6, 9], k=40))
        for _ in range(500)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{prose(0, 50_000)} {HEX}",
        "token:token:abcdef",
        ACCESS[:19],
        HEX[:23],
        HEX,
        HEX,
    ]
    result = collect_by_id(scan_secrets(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span)
            for span in result[doc_id].spans
            if span.kind in BASE_SECRET_KINDS
        ] == reference_scan(text or "")
        # The prefilter that selects texts to scan must have no false negatives.
        assert list(map(tuple, result[doc_id].spans)) == find_secrets(text or "", 256)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("user = alice", []),
        ("pwd = hunter2", []),
        (f"see {RANDOM_WORD}", []),
        ("user = alice, host = db.example", []),
        (f"host = db.example {RANDOM_WORD}", []),
        ("user = alice\npwd = hunter2", ["identifier alice", "secret hunter2"]),
        ("pwd: hunter2; Server=db.example", ["secret hunter2", "endpoint db.example"]),
        (f"{ACCESS} {RANDOM_WORD}", [f"access {ACCESS}", f"secret {RANDOM_WORD}"]),
        (
            "login: alice password: hunter2",
            ["identifier alice", "assign password: hunter2"],
        ),
        (
            "postgres://bob:pw@db.example/x",
            ["identifier bob", "secret pw", "endpoint db.example/x"],
        ),
        (f"commit {HEX} at https://code.example/x", [f"hex {HEX}"]),
        ("Host: Germany\nTurkey: second place", []),
        ("User: which way?\nCompass: north", []),
        (
            "Ghost: white, Bläßpass: none, COMPASS: north, abuser: nobody, pwd: alone",
            [],
        ),
        ("db_user=alice db_pass=hunter2", ["identifier alice", "secret hunter2"]),
        (
            "DBHost: db.example secretKey: hunter2",
            ["endpoint db.example", "secret hunter2"],
        ),
        ("user = alice\n\npwd = hunter2", []),
        (f"user = alice\n[{'long ' * 30}]\npwd = hunter2", []),
        ("[one]\nuser = alice\n[two]\npwd = hunter2", []),
        (
            f"user = alice{' ' * 250}pwd = hunter2",
            ["identifier alice", "secret hunter2"],
        ),
        (f"user = alice{' ' * 251}pwd = hunter2", []),
    ],
)
def test_low_confidence_parts_require_nearby_counterpart_in_same_scope(text, found):
    assert [
        f"{kind} {text[start:end]}" for kind, start, end in find_secrets(text, 256)
    ] == found


def test_assignment_span_covers_name_and_value(spark):
    docs = documents(spark, [(1, f'é😀 my_Token = "{HEX}" secret: short')])
    assert list(map(tuple, scan_secrets(docs).first().spans)) == [
        ("assign", 6, 39),
        ("hex", 15, 39),
    ]
    assert (
        redact_secrets(docs).first().text == 'é😀 my_Token = "[REDACTED]" secret: short'
    )


def test_linking_matches_pairwise_comparison():
    rng = random.Random(0)
    max_distance = 30
    n_linked = 0
    # Each template is (prefix, value, kind, role, roles that can confirm it).
    templates = [
        ("user=", "alice", "identifier", "identifier", {"secret"}),
        ("db_pass: ", "hunter2", "secret", "secret", {"identifier", "endpoint"}),
        ("", RANDOM_WORD, "secret", "secret", {"identifier"}),
        ("mailServer=", "db.example", "endpoint", "endpoint", {"secret"}),
        ("", ACCESS, "access", "identifier", None),
        ("", HEX, "hex", "secret", None),
    ]
    for _ in range(1000):
        text, scope, parts = "", 0, []
        for prefix, value, *attributes in rng.choices(
            templates, [3, 3, 2, 3, 1, 1], k=6
        ):
            parts.append(
                (len(text + prefix), len(text + prefix + value), scope, *attributes)
            )
            gap = rng.choice(
                [
                    "\n\n",
                    "\n[next]\n",
                    " Turkey: second\n",
                    *(" " * n for n in range(1, 36, 2)),
                ]
            )
            text = text + prefix + value + gap
            scope = scope + gap.startswith("\n")

        def is_reported(part, candidates):
            start, end, part_scope, *_, confirming_roles = part
            nearby = (
                other
                for other in candidates
                if max(other[0] - end, start - other[1]) <= max_distance
            )
            return not confirming_roles or any(
                other[2] == part_scope and other[4] in confirming_roles
                for other in nearby
            )

        secrets = [
            part for part in parts if part[4] == "secret" and is_reported(part, parts)
        ]
        reported = [
            part
            for part in parts
            if part in secrets or (part[4] != "secret" and is_reported(part, secrets))
        ]
        assert find_secrets(text, max_distance) == [
            (kind, start, end) for start, end, _, kind, *_ in reported
        ]
        n_linked += sum(bool(part[5]) for part in reported)
    assert 1000 < n_linked < 4000


def test_redacts_credential_parts_of_any_length(spark):
    docs = documents(
        spark, [(1, f"see postgres://{'u' * 5000}:{'p' * 5000}@db.example/x now")]
    )
    assert (
        redact_secrets(docs).first().text
        == "see postgres://[REDACTED]:[REDACTED]@[REDACTED] now"
    )


@pytest.mark.parametrize("unit", ["ssh://a:", "a:", "://", "\n[", "user ", "aA"])
def test_repeated_partial_matches_avoid_excessive_backtracking(unit):
    assert find_secrets("ftp://" + unit * 100_000, 256) == []


def test_links_many_parts_without_pairwise_comparison():
    assert len(find_secrets("user=alice pwd=hunter2 " * 20_000, 256)) == 40_000


def test_redaction_changes_only_secrets(spark):
    texts = {
        f'é😀 token = "{HEX}" and {ACCESS}': 'é😀 token = "[REDACTED]" and [REDACTED]',
        f"{HEX} user=alice": "[REDACTED] user=[REDACTED]",
        "user = alice": "user = alice",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs = documents(spark, [*enumerate(texts), (None, HEX), (None, HEX)])
    redacted = redact_secrets(docs)
    assert redacted.schema.simpleString() == docs.schema.simpleString()
    assert redacted.count() == len(texts) + 2
    expected = dict(enumerate(texts.values())) | {None: "[REDACTED]"}
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(redacted).items()
    } == expected


def test_recomputes_length_only_for_redacted_rows(spark):
    docs = table(
        spark, "text STRING, n INT", [(f"é {HEX}", 26), ("clean", 999), ("clean", None)]
    )
    assert_rows_equal(
        redact_secrets(docs, length_col="n"),
        [("é [REDACTED]", 12), ("clean", 999), ("clean", None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_secrets(documents(spark, [])).collect()
        == redact_secrets(documents(spark, [])).collect()
        == []
    )
