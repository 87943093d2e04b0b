"""Small test tables covering edge cases, including a hot key that holds a third of the rows.

All data is synthetic, including the deliberately malformed CSV and JSON.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ballast.passengers import MODEL_NAME
from ballast.sources.tables import SCHEMAS
from tests.support import utc

NAN, INF = math.nan, math.inf
INT_MAX = 2**31 - 1

HEADER = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
)
VALID_BODY = {
    "Pclass": 2,
    "Sex": 1,
    "Age": 40.0,
    "SibSp": 1,
    "Parch": 2,
    "Fare": 30.5,
    "Embarked": 1,
    "FamilySize": 4,
    "IsAlone": 0,
}

_OTHER_SCHEMAS = {
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE",
    "customer": "c_custkey BIGINT, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, event_type STRING, value DOUBLE",
}
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}
_MODELS = ("logreg_a", "logreg_b", "logreg_c", "forest_a", "boosted_a")
_START_TIME = utc(2025, 3, 8)


def write_table(output_dir: Path, name: str, rows: Sequence[Sequence]) -> None:
    """Write tuples to ``<name>.parquet`` using the table's declared schema."""
    fields = [field.split() for field in (SCHEMAS | _OTHER_SCHEMAS)[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    # Column statistics exclude NaN, which makes DuckDB prune incorrectly.
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        output_dir / f"{name}.parquet",
        write_statistics=False,
    )


def write_edge_case_tables(output_dir: Path, empty: Sequence[str] = ()) -> None:
    """Write all tables; those named in ``empty`` get no rows."""
    rng = random.Random(7)
    runs = _generate_runs(rng)
    requests = _generate_requests(rng)
    tables = {
        "passengers_train": _generate_passengers(rng, 600, labeled=True),
        "passengers_test": _generate_passengers(rng, 200, labeled=False),
        "manifest_files": _generate_manifest_files(rng),
        "score_requests": requests,
        "request_outcomes": _generate_outcomes(rng, requests),
        "holdout_scores": _generate_holdout_scores(rng),
        "training_runs": runs,
        "model_versions": _generate_model_versions(rng, runs),
        "saved_models": _generate_saved_models(rng),
        "tree_nodes": _generate_tree_nodes(rng),
        "orders": _generate_orders(rng),
        "customer": _generate_customers(rng),
        "events": _generate_events(rng),
        "training_splits": _generate_splits(rng, runs),
    }
    for name, rows in tables.items():
        write_table(output_dir, name, [] if name in empty else rows)


def make_request_body(**changes: object) -> str:
    return json.dumps(VALID_BODY | changes)


def make_body_with_raw_field(field_name: str, raw_value: str) -> str:
    """Build a request body with one field set to raw text, which may be invalid JSON."""
    return make_request_body(**{field_name: "@"}).replace('"@"', raw_value)


def _sample_with_edge_cases(
    rng: random.Random, default: object, edge_cases: Sequence, probability: float = 0.15
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_passengers(rng: random.Random, n: int, labeled: bool) -> list[tuple]:
    names = [
        'Ann "Jo", Ms.',
        "a\\",
        " pad ",
        "",
        None,
        "two\nlines",
        "cr\r\nlf\r",
        "Ōe 大江",
        "#1",
        '"',
        "\\N",
    ]
    rows = []
    for i in range(n):
        pclass = rng.choice([1, 2, 3, 3])
        is_male = rng.random() < 0.6
        survived = int(rng.random() < (0.95 - 0.15 * pclass - 0.35 * is_male))
        row = (
            _sample_with_edge_cases(rng, i, [None, 5, -i, 2**63 - 1]),
            _sample_with_edge_cases(rng, survived, [None, -1, 2], 0.05),
            _sample_with_edge_cases(rng, pclass, [None, 0, 4], 0.05),
            rng.choice(names),
            _sample_with_edge_cases(
                rng, "male" if is_male else "female", [None, "Male", "", "male "]
            ),
            _sample_with_edge_cases(
                rng, rng.randrange(2, 160) / 2, [None, None, NAN, INF, -0.0, 0.0, -1.0]
            ),
            _sample_with_edge_cases(rng, rng.randrange(3), [None, -1, 8]),
            _sample_with_edge_cases(rng, rng.randrange(2), [None, 5]),
            _sample_with_edge_cases(rng, f"T{i}", ["", None]),
            _sample_with_edge_cases(
                rng,
                round(rng.expovariate(0.03), 2) * (i % 3 > 0),
                [None, NAN, -INF, 1e-300],
            ),
            None,
            _sample_with_edge_cases(
                rng, rng.choice("SSCQ"), [None, "c", " C", "Ｃ", ""]
            ),
        )
        rows.append(row if labeled else row[:1] + row[2:])
    overflow_row = (
        None,
        1,
        1,
        "big",
        "male",
        1.0,
        INT_MAX,
        INT_MAX,
        "T",
        1.0,
        "C1",
        "S",
    )
    return [*rows, *rows[:20], *([overflow_row] if labeled else [])]


def _generate_manifest_files(rng: random.Random) -> list[tuple]:
    def generate_line(labeled: bool = True) -> str:
        passenger_id = rng.choice([5, 5, "", rng.randrange(900), rng.randrange(900)])
        label = (
            [_sample_with_edge_cases(rng, rng.randrange(2), ["", 2])] if labeled else []
        )
        other_fields = [
            rng.randint(1, 3),
            '"Doe, J"',
            rng.choice(["male", "female", ""]),
        ]
        other_fields += [
            rng.choice([22, "", 40.5]),
            0,
            rng.randrange(2),
            "T",
            rng.randrange(90),
            "",
            "C",
        ]
        return ",".join(map(str, [passenger_id, *label, *other_fields]))

    def make_line_with_field(position: int, text: str) -> str:
        fields = ["7", "1", "3", "N", "male", "30", "0", "0", "T", "8.5", "", "S"]
        return ",".join([*fields[:position], text, *fields[position + 1 :]])

    edge_case_lines = [
        *(
            make_line_with_field(0, text)
            for text in ("+7", "007", "9223372036854775807", "9223372036854775808")
        ),
        *(
            make_line_with_field(2, text)
            for text in ("3.0", " 3", '"3"', '""', "-0", "2147483648", "٣", "3\r3")
        ),
        *(
            make_line_with_field(5, text)
            for text in ("1e2", ".5", "5.", "-1E-3", "1e999", "NaN", "1d", "0x10", ".")
        ),
        *(
            make_line_with_field(3, text)
            for text in ('"a ""b"", c"', '""""', " x ", "a\\", '"open', "é" * 70_000)
        ),
        make_line_with_field(3, '"' + '""' * 30_000 + '"'),
        make_line_with_field(9, '"7,50"'),
        make_line_with_field(9, "7,50"),
        HEADER,
        "",
        " ",
        ",,,,,,,,,,,",
        "1,2",
    ]
    unlabeled_header = HEADER.replace("Survived,", "")
    file_contents = [
        "\n".join([HEADER, *edge_case_lines]),
        "\r\n".join([HEADER, *(generate_line() for _ in range(150)), ""]),
        *("\n".join([HEADER, *(generate_line() for _ in range(15))]) for _ in range(4)),
        *(
            "\n".join(
                [unlabeled_header, *(generate_line(False) for _ in range(15)), ""]
            )
            for _ in range(5)
        ),
        'Embarked,"Fare",Parch,SibSp,Age,Sex,Pclass,Age,"a,""b""",\nQ,1,0,0,3,male,1,old,,3000000000',
        f"{HEADER.lower()}\n{generate_line()}",
        f"{HEADER.replace('Age,', '')}\n1,2",
        f"\n{HEADER}\n{generate_line()}",
        f"{HEADER}\n{make_line_with_field(1, '')}",
        HEADER,
        "",
    ]
    return [
        (100 - i, _START_TIME + timedelta(hours=rng.randrange(3)), text)
        for i, text in enumerate(file_contents)
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    valid_body = make_request_body()
    edge_case_numbers = [
        '"3"',
        '" 3 "',
        "3.0",
        "3e0",
        "2.5",
        "true",
        '"true"',
        "null",
        '""',
        '"NaN"',
        "NaN",
    ]
    edge_case_numbers += [
        "-Infinity",
        "1e400",
        '"+3"',
        '"3."',
        "03",
        "[3]",
        '{"a": 1, "a": 2}',
        "-0.0",
        "1e-400",
    ]
    edge_case_numbers += [
        "2147483647",
        "2147483648",
        "-2147483648",
        '"\\t3"',
        '"\\u0033"',
        "1" + "0" * 30,
    ]
    edge_case_bodies = [
        *(
            make_body_with_raw_field(name, text)
            for name in ("SibSp", "Fare")
            for text in edge_case_numbers
        ),
        *(
            None,
            "",
            " ",
            "null",
            "3",
            '"text"',
            "{}",
            f"[{valid_body}]",
            valid_body[:-1],
            valid_body[:20],
            f" \n{valid_body}\t",
        ),
        *(
            f"{valid_body} x",
            f"{valid_body}{valid_body}",
            f"{valid_body},{valid_body}",
            f"{valid_body}]}}",
            valid_body[:-1] + ",}",
        ),
        valid_body.replace('"', "'"),
        valid_body.replace("Pclass", "pclass"),
        valid_body[:-1] + ', "Age": null}',
        '{"Age": "old", ' + valid_body[1:],
        make_request_body(
            extra={"Age": [1, {"x": 'say "true'}]},
            note="z" * 20_000,
            __seal=1,
            corrupt=1,
        ),
        make_request_body(Sex=2, FamilySize=99, IsAlone=1),
        make_request_body(Age=1e308, Fare=-1e308),
    ]

    def generate_valid_body() -> str:
        sibsp, parch = rng.randrange(2), rng.randrange(2)
        return make_request_body(
            Pclass=rng.randint(1, 3),
            Sex=rng.randrange(2),
            Age=rng.randrange(2, 160) / 2,
            Fare=round(rng.expovariate(0.02), 2),
            SibSp=sibsp,
            Parch=parch,
            FamilySize=sibsp + parch + 1,
            IsAlone=int(sibsp + parch == 0),
        )

    boundary_times = [
        _START_TIME,
        utc(2025, 3, 17),
        utc(2025, 3, 17) - timedelta(microseconds=1),
        utc(1969, 12, 31, 23, 30),
    ]
    rows = [
        (
            request_id,
            _sample_with_edge_cases(
                rng,
                _START_TIME + timedelta(seconds=rng.randrange(20 * 86400)),
                boundary_times,
            ),
            rng.choice([None, 1, 1, rng.randrange(8)]),
            body,
        )
        for request_id, body in enumerate(
            [*(generate_valid_body() for _ in range(400)), *edge_case_bodies]
        )
    ]
    duplicates = [rows[0]] * 250 + rng.sample(rows, 40)
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _generate_outcomes(rng: random.Random, requests: Sequence[tuple]) -> list[tuple]:
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    delays = [
        timedelta(0),
        -microsecond,
        week,
        week + microsecond,
        timedelta(days=1),
        timedelta(hours=5),
    ]
    rows = [
        (
            request_id,
            _sample_with_edge_cases(rng, rng.randrange(2), [None, -1, 2]),
            received_at + rng.choice(delays),
        )
        for request_id, received_at, *_ in rng.choices(requests, k=700)
    ]
    hot_id, hot_received_at = requests[0][:2]
    hot_key_rows = [
        (hot_id, i % 2, hot_received_at + timedelta(minutes=i)) for i in range(200)
    ]
    return [*rows, *hot_key_rows, (10**9, 1, _START_TIME)]


def _generate_holdout_scores(rng: random.Random) -> list[tuple]:
    def generate_rows(
        n: int, labels: Sequence = (0, 1), spread: float = 1.0
    ) -> list[tuple]:
        samples = [(rng.choice(labels), rng.random()) for _ in range(n)]
        return [
            (
                rng.choice([1, 3, None]),
                rng.choice([0, 1, None]),
                _sample_with_edge_cases(rng, label, [None, 2], 0.05),
                _sample_with_edge_cases(
                    rng,
                    0.5 + spread * round(noise - 0.6 + 0.2 * label, 2),
                    [None, NAN, 0.5],
                    0.1,
                ),
                _sample_with_edge_cases(rng, float(noise > 0.5), [None, NAN, 0.5], 0.1),
            )
            for label, noise in samples
        ]

    tied_rows = generate_rows(40)
    extremes = [
        (1, 1, label, score, 1.0)
        for label in (0, 1)
        for score in (INF, -INF, 0.0, -0.0)
    ]
    candidates = {
        (MODEL_NAME, "LogReg"): generate_rows(300) + extremes,
        (MODEL_NAME, "GBT"): generate_rows(150, spread=1e-12),
        **{
            ("tied", algorithm): tied_rows
            for algorithm in ("GBT", "RandomForest", "Zeta", "alpha", "Ärger")
        },
        ("one_class", "LogReg"): generate_rows(10, labels=[1]),
        ("one_class", "GBT"): generate_rows(10, labels=[0]),
        ("name_1", "GBT"): generate_rows(30, spread=0.0),
        ("name_2", "GBT"): [(1, 1, None, None, None)],
        ("name_3", "LogReg"): generate_rows(30),
    }
    return [
        (*key, None, *row)
        for key, scored_rows in candidates.items()
        for row in scored_rows
    ]


def _generate_runs(rng: random.Random) -> list[tuple]:
    rows = []
    for job_id in range(120):
        name = rng.choice([MODEL_NAME, MODEL_NAME, *(f"name_{i}" for i in range(4))])
        for run_no in rng.choice([(1, 2, 3), (1, 2, 3), (1, 1), (2,)]):
            rows.append(
                (
                    f"{rng.getrandbits(128):032x}",
                    2**60 + job_id,
                    name,
                    rng.choice(["LogReg", "RandomForest", "GBT", None]),
                    run_no,
                    _sample_with_edge_cases(
                        rng, "FINISHED", ["FAILED", "RUNNING", "finished"], 0.05
                    ),
                    utc(2025, 1, 31, 22) + timedelta(minutes=job_id * 3),
                    _sample_with_edge_cases(
                        rng, 0.5 + rng.randrange(job_id // 10 + 2) / 40, [None, NAN]
                    ),
                    rng.choice([0.6, 0.7, None, NAN]),
                    rng.choice([*_MODELS, "gone"]),
                )
            )
    return rows


def _generate_splits(rng: random.Random, runs: Sequence[tuple]) -> list[tuple]:
    edge_cases = [(None, None), (0, 0), (2, 1), (50, 50), (50, 60), (2**62, 2**61)]
    job_ids = sorted({run[1] for run in runs})
    return [
        (job_id, 800, *_sample_with_edge_cases(rng, (200, 80), edge_cases, 0.4))
        for job_id in job_ids
        if rng.random() < 0.9
    ]


def _generate_model_versions(rng: random.Random, runs: Sequence[tuple]) -> list[tuple]:
    def find_run_id(model_dir: str) -> str:
        return next(run[0] for run in runs if run[-1] == model_dir)

    def sample_run_id() -> str | None:
        return _sample_with_edge_cases(rng, rng.choice(runs)[0], [None, "unknown"], 0.3)

    day = timedelta(days=1)
    served_versions = [
        (MODEL_NAME, 2 * i, sample_run_id(), "Archived", _START_TIME + i // 2 * day)
        for i in range(1, 30)
    ]
    served_versions += [
        (
            MODEL_NAME,
            101,
            find_run_id("logreg_a"),
            "Production",
            _START_TIME + 16 * day,
        ),
        (
            MODEL_NAME,
            103,
            find_run_id("forest_a"),
            "Production",
            _START_TIME + 16 * day,
        ),
        (MODEL_NAME, 105, find_run_id("boosted_a"), "Staging", _START_TIME + 17 * day),
    ]
    stages = ["Production", "Staging", "Archived", "None", "production"]
    other_versions = [
        (
            name,
            version,
            sample_run_id(),
            rng.choice(stages),
            _START_TIME + rng.randrange(3) * day,
        )
        for name in ("name_1", "name_2", "name_3", "tied", "other")
        for version in rng.sample(range(1, 20), 6)
    ]
    last_run = next(
        run for run in reversed(runs) if run[2] == "name_0" and run[5] == "FINISHED"
    )
    return [
        *served_versions,
        *other_versions,
        ("name_0", 4, last_run[0], "Staging", _START_TIME),
    ]


def _generate_saved_models(rng: random.Random) -> list[tuple]:
    feature_std = [0.8, 0.5, 12.0, 1.0, 0.8, 35.0, 0.6, 1.5, 0.45]
    constant_port_std = [*feature_std[:6], 0.0, *feature_std[7:]]

    def generate_coefficients() -> list[float]:
        return [-0.6, -1.2, *(rng.uniform(-0.3, 0.3) for _ in range(7))]

    return [
        ("logreg_a", "LogReg", feature_std, 2.5, generate_coefficients()),
        ("logreg_b", "LogReg", feature_std, 2.6, generate_coefficients()),
        ("logreg_c", "LogReg", constant_port_std, 2.7, generate_coefficients()),
        ("forest_a", "RandomForest", constant_port_std, 0.0, []),
        ("boosted_a", "GBT", feature_std, 0.0, []),
    ]


def _generate_tree_nodes(rng: random.Random) -> list[tuple]:
    """Generate unbalanced trees with sparse node ids, a single-leaf tree, and thresholds that rows match exactly."""
    rows = []
    for model_dir, min_leaf_value in (("forest_a", 0.0), ("boosted_a", -1.0)):
        for tree_no in range(7):
            unused_ids = rng.sample(range(1, 500), 200)
            pending = [(0, 0)]
            weight = rng.choice([1.0, 0.1])
            while pending:
                node_no, depth = pending.pop()
                if tree_no == 3 or depth > rng.randrange(1, 6):
                    node = (-1, 0.0, -1, -1, rng.uniform(min_leaf_value, 1))
                else:
                    children = unused_ids.pop(), unused_ids.pop()
                    pending += [(child, depth + 1) for child in children]
                    node = (
                        rng.randrange(9),
                        rng.choice([0.0, 1.0, 2.0, 2.5]),
                        *children,
                        0.0,
                    )
                rows.append((model_dir, tree_no, node_no, *node, weight))
    return rng.sample(rows, len(rows))


def _generate_orders(rng: random.Random) -> list[tuple]:
    return [
        (
            _sample_with_edge_cases(rng, key, [-key, 2**62 + key]),
            rng.choice([1, None, 999, rng.randrange(30), rng.randrange(30)]),
            rng.choice(["O", "F", "P", "f", None]),
            _sample_with_edge_cases(rng, rng.uniform(1e3, 5e5), [None, NAN, INF]),
        )
        for key in range(1, 500)
    ]


def _generate_customers(rng: random.Random) -> list[tuple]:
    return [
        (
            key,
            _sample_with_edge_cases(rng, rng.randrange(5), [None, -2]),
            _sample_with_edge_cases(rng, rng.uniform(-900, 9000), [None, NAN, -INF]),
            rng.choice(["BUILDING", "MACHINERY", "building", None]),
        )
        for key in range(30)
    ]


def _generate_events(rng: random.Random) -> list[tuple]:
    before = datetime(2024, 1, 3)
    boundary = datetime(2024, 1, 16)
    edge_cases = [None, NAN, INF, 0.0, -0.0]
    mixed_events = [
        (
            rng.choice([before, boundary, boundary - timedelta(microseconds=1), None]),
            rng.choice(["view", "view", "View", None]),
            _sample_with_edge_cases(rng, round(rng.expovariate(0.1), 1), edge_cases),
        )
        for _ in range(500)
    ]
    one_sided_events = [(before, "old_only", 1.0), (boundary, "new_only", 1.0)]
    one_sided_events += [
        (before, "no_values", None),
        (boundary, "no_values", 2.0),
        (boundary, "no_values", None),
    ]
    return [
        (event_id, *event)
        for event_id, event in enumerate(mixed_events + one_sided_events)
    ]
