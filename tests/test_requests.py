"""Test request validation. All request bodies are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import json
import math
import random
import re

from ballast.operators.requests import get_latest_outcomes, validate_requests
from ballast.passengers import FEATURES, REQUEST_FIELDS
from tests.awkward_tables import VALID_BODY, make_request_body, make_body_with_raw_field
from tests.support import assert_rows_equal, collect_sorted_rows, table, utc

PADDED_NUMBER = re.compile(r" *-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)? *")
GOOD = make_request_body()
EXPECTED_ERRORS = {
    GOOD: "",
    make_request_body(extra={"Age": "old"}): "",
    make_request_body(Pclass="3", Sex=True, SibSp=3.0, Fare=" 7.5 "): "",
    make_request_body(FamilySize=99): "",
    '{"Age": "old", ' + GOOD[1:]: "",
    GOOD[:-1] + ', "Age": null}': "Age",
    GOOD[:-1] + ', "Pclass": 2.5}': "Pclass",
    make_request_body(Parch=2**31, Fare=10**30): "Parch",
    make_request_body(Pclass=3.5, Sex="male"): "Pclass,Sex",
    make_request_body(
        Sex="true", Age="NaN", Parch=2**31, IsAlone=""
    ): "Sex,Age,Parch,IsAlone",
    make_body_with_raw_field("Fare", "1e999"): "Fare",
    GOOD.replace("Embarked", "embarked"): "Embarked",
    "{}": ",".join(VALID_BODY),
    make_body_with_raw_field("Sex", r'"tru\u0065"'): "Sex",
    make_body_with_raw_field("Sex", r'"fa\u006Cse"'): "Sex",
    make_body_with_raw_field("extra", "7" * 1200): "",
    make_body_with_raw_field(
        "extra", f'[-1, "{"7" * 1200}, \\"", {{"a": 0.{"7" * 1200}e-3 }}]'
    ): "",
    make_body_with_raw_field("Pclass", "2." + "0" * 1200): "",
    make_body_with_raw_field("Fare", "7" * 1200): "Fare",
    make_body_with_raw_field("extra", "0" + "7" * 1200): "body",
    GOOD[:-1] + f', {"7" * 1200}: 1}}': "body",
    **dict.fromkeys(
        [None, "", "null", f"[{GOOD}]", GOOD[:-1], f"{GOOD} x", f"{GOOD},{GOOD}"],
        "body",
    ),
    **dict.fromkeys(
        [
            GOOD.replace('"', "'"),
            make_body_with_raw_field("Age", "NaN"),
            GOOD[:-1] + ",}",
        ],
        "body",
    ),
}


def validate_bodies(spark, bodies):
    return validate_requests(
        table(spark, "id INT, body STRING", enumerate(bodies)), REQUEST_FIELDS
    )


def reference_validate(body: str) -> tuple:
    """Return the expected errors and feature values, using Python's JSON parser as the reference."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        fields = json.loads(body, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return ("body", *[None] * len(FEATURES))
    valid_values = {}
    for field in REQUEST_FIELDS:
        value = fields.get(field.name)
        if isinstance(value, str) and PADDED_NUMBER.fullmatch(value):
            value = float(value)
        if isinstance(value, bool | float) and math.isfinite(value):
            if field.dtype == "double":
                valid_values[field.name] = float(value)
            elif value == int(value) and -(2**31) <= value < 2**31:
                valid_values[field.name] = int(value)
    errors = ",".join(
        field.name for field in REQUEST_FIELDS if field.name not in valid_values
    )
    return (errors, *([None] * len(FEATURES) if errors else valid_values.values()))


def test_reports_accepted_flag_and_errors(spark):
    result_df = validate_bodies(spark, EXPECTED_ERRORS).select(
        "id", "accepted", "errors"
    )
    assert_rows_equal(
        result_df,
        [(i, not errors, errors) for i, errors in enumerate(EXPECTED_ERRORS.values())],
    )


def test_features_are_cast_when_accepted_and_null_when_rejected(spark):
    bodies = [
        make_request_body(Pclass="3", Sex=False, Age=7, Fare="1e1"),
        make_request_body(Age=None),
    ]
    assert_rows_equal(
        validate_bodies(spark, bodies).select(*FEATURES),
        [(3, 0, 7.0, 1, 2, 10.0, 1, 4, 0), (None,) * 9],
    )


def test_validation_matches_strict_parser_on_fuzzed_bodies(spark):
    rng = random.Random(5)
    tokens = [
        *'{}[]",:.-+eE019 \t\n\\x',
        "true",
        '"true"',
        "null",
        '"Age":',
        "\\u0041",
        "é",
        "\x00",
        "1e308",
    ]
    bodies = []
    for _ in range(6_000):
        body = rng.choice(
            [
                GOOD,
                GOOD.replace(" ", ""),
                make_request_body(Sex=True, Age="3", more={"a": [1, "b"]}),
            ]
        )
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(body) + 1)
            body = (
                body[:start]
                + rng.choice(["", *tokens])
                + body[start + rng.randrange(3) :]
            )
        bodies.append(body)
    expected = [(i, *reference_validate(body)) for i, body in enumerate(bodies)]
    assert len({row[1] for row in expected}) > 10
    assert_rows_equal(
        validate_bodies(spark, bodies).select("id", "errors", *FEATURES),
        expected,
        tolerance=0,
    )


def test_keeps_latest_valid_outcome_and_prefers_positive_label_on_ties(spark):
    earlier, later = utc(2025, 1, 1), utc(2025, 1, 2)
    rows = [
        (1, 1, earlier),
        (1, 0, later),
        (2, 0, later),
        (2, 1, later),
        (3, 0, earlier),
        (3, 2, later),
        (4, None, later),
    ]
    outcomes_df = table(
        spark, "request_id BIGINT, survived INT, reported_at TIMESTAMP", rows
    )
    assert [
        row[:2]
        for row in collect_sorted_rows(get_latest_outcomes(outcomes_df, "survived"))
    ] == [(1, 0), (2, 1), (3, 0)]
