"""Small clinical test tables. All patients, lines and malformed records are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

N_FEATURES = 5675
START_TIME = datetime(2026, 3, 7, 20)

_LINE_COLUMNS = {
    "line_id": pa.int64(),
    "file_name": pa.string(),
    "received_at": pa.timestamp("us"),
    "line": pa.string(),
}
TABLE_COLUMNS = {
    "patient_events": {
        "patient_id": pa.int64(),
        "event_id": pa.string(),
        "event_description": pa.string(),
        "event_date": pa.date32(),
        "value": pa.float64(),
    },
    "mortality": {
        "patient_id": pa.int64(),
        "outcome_date": pa.date32(),
        "label": pa.int32(),
    },
    "event_lines": _LINE_COLUMNS,
    "mortality_lines": _LINE_COLUMNS,
    "sample_lines": {
        "line_id": pa.int64(),
        "dataset": pa.string(),
        "site_id": pa.int64(),
        "line": pa.string(),
    },
    "patient_vectors": {
        "vector_id": pa.int64(),
        "patient_id": pa.int64(),
        "site_id": pa.int64(),
        "observed_at": pa.timestamp("us"),
        "features": pa.list_(pa.struct({"idx": pa.int32(), "value": pa.float64()})),
    },
    "physician_feedback": {
        "feedback_id": pa.int64(),
        "vector_id": pa.int64(),
        "given_at": pa.timestamp("us"),
        "label": pa.int32(),
    },
    "stored_models": {
        "model_id": pa.int64(),
        "eta": pa.float64(),
        "mu": pa.float64(),
        "weights": pa.list_(pa.float64()),
    },
    "model_features": {
        "event_id": pa.string(),
        "idx": pa.int64(),
        "divisor": pa.int64(),
    },
}

# U+FF21 sorts after the emoji in UTF-16 but before it in UTF-8.
_CODES = [
    f"{kind}{number}"
    for kind in ("DIAG", "LAB", "DRUG")
    for number in (1, 2, 3, 4, 10, 99)
]
_EDGE_CASE_CODES = [
    "",
    " LAB1",
    "LAB1 ",
    "lab1",
    "DRUGLAB7",
    'LAB"5',
    "LAB\uff21",
    "LAB\U0001f600",
    "X",
]
_DATASETS = ("training", "testing")
_PATIENT_IDS = [-5, 0, 2**40, 2**63 - 1, *range(1, 30)]
_REFERENCE_DATE = date(3265, 3, 1)
_DAYS_BACK = [
    -31,
    -30,
    -29,
    -1,
    0,
    0,
    1,
    30,
    60,
    365,
    1000,
    1999,
    2000,
    2001,
    2030,
    2031,
]

# The malformed lines and vectors below are synthetic test data.
_MALFORMED_EVENT_LINES = [
    "",
    " ",
    ",,,,",
    "patient,code,description,date,value",
    "1",
    "1,LAB1,short",
    "1,LAB1,long,3265-03-01,1.0,more,fields",
    '1,LAB1,"with, comma",3265-03-01,1.0',
    '"1","LAB1","say ""ah""","3265-03-01",""',
    '1,"",empty code,3265-03-01,1',
    '1,LAB1,"never closed,3265-03-01,1',
    '1,LAB1,"closed" early,3265-03-01,1',
    '1,LAB1,""",3265-03-01,1',
    '1,LAB1,inch " mark,3265-03-01,1',
    "\0" + "1,LAB1,nul,3265-03-01,1",
    *(
        f"{patient_id},LAB1,id,3265-03-01,1"
        for patient_id in (
            " 1",
            "1 ",
            "+1",
            "-0",
            "1.0",
            "\u0661",
            2**63,
            "0" * 30 + "2",
            "1\u2028",
        )
    ),
    *(
        f"2,LAB2,date,{day},1"
        for day in (
            "3265-02-29",
            "3264-02-29",
            "3265-3-1",
            "3265-03-01T00",
            " 3265-03-01",
        )
    ),
    *(f"31,LAB2,old,{day},1" for day in ("0000-01-01", "1582-10-10", "1580-01-01")),
    *(
        f"3,LAB3,value,3265-03-01,{value}"
        for value in (
            "NaN",
            "inf",
            "1e999",
            "1e-999",
            "1d",
            "0x1p3",
            " 1",
            ".",
            "1.",
            ".5",
            "+2E3",
        )
    ),
]
_MALFORMED_DEATH_LINES = [
    "",
    "patient,date,label",
    "4;3265-03-31;1",
    ",3265-03-31,1",
    "20,,1",
    "21,3265-13-01,yes",
    f"22,3265-03-31,{2**31}",
    "23,3265-03-31,0,registry",
    "500,3265-03-31",
]
_MALFORMED_SAMPLE_LINES = [
    "",
    " \t",
    "1",
    "0 ",
    "+1 0:1",
    "1.0e0 +3:.5",
    "-0 -0:1.",
    "-1 2:1",
    "2 2:1",
    "? 2:1",
    "2:1",
    "1\t4:0.5\v5:0.5\f6:1e-3  ",
    "1 7:1 7:0.5 3:0.25 7:0.125",
    "0 5674:1 8:0",
    "0 5675:1",
    "0 -1:1",
    f"0 {2**31}:1",
    f"0 {'9' * 40}:1 x",
    f"1 {'0' * 40}9:1",
    "1 qid:3 2:1",
    "1 2:1 # note",
    "1 2:",
    "1 2:nan",
    "1 2:1e999",
    "1 2:1:1",
    "1\u00a02:1",
    "1 2:1\u0085",
    "1 3:500000 40:250000",
    "0 4:333333 41:125000",
]
_MALFORMED_VECTORS = [
    None,
    [],
    [None],
    [(None, 1.0)],
    [(1, None)],
    [(1, float("nan"))],
    [(1, float("inf"))],
    [(-1, 1.0)],
    [(N_FEATURES, 1.0)],
    [(9, 0.5), (2, 0.0), (9, 0.25)],
    [(0, 1 / 128), (N_FEATURES - 1, -3.0)],
    [(50, 1e6)],
    [(51, 123456789012.3456), (52, -1e23)],
]


def to_arrow(name: str, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(TABLE_COLUMNS[name], row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(TABLE_COLUMNS[name]))


def write(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to ``folder`` as Parquet; those not in ``rows_by_table`` are empty."""
    for name in TABLE_COLUMNS:
        pq.write_table(
            to_arrow(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def make_deployed_model_rows() -> dict[str, list[tuple]]:
    """Generate three models with distinct IDs and hyperparameters, plus a partial vocabulary."""
    rng = random.Random(1)
    known_codes = [*_CODES[::2], "", "LAB1 "]
    codes = known_codes + [f"RETIRED{i}" for i in range(N_FEATURES - len(known_codes))]
    return {
        "stored_models": [
            (model_id, eta, mu, [rng.gauss(0, 1) for _ in range(N_FEATURES)])
            for model_id, eta, mu in (
                (12, 0.01, 0.0),
                (-3, 0.1, 0.01),
                (2**40, 0.5, 1.0),
            )
        ],
        "model_features": [
            (code, idx, rng.randint(1, 3)) for idx, code in enumerate(codes)
        ],
    }


def make_adversarial_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows with nulls, ties, duplicates, window boundary dates and malformed text.

    Every large table is skewed by a hot key.
    """
    rng = random.Random(seed)

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.08 else value

    def make_event() -> tuple:
        patient_id = 7 if rng.random() < 1 / 3 else rng.choice(_PATIENT_IDS)
        fields = (
            patient_id,
            rng.choice(_CODES + _EDGE_CASE_CODES),
            rng.choice(["Insulin", "insulin", "Ünit", ""]),
            _REFERENCE_DATE - timedelta(rng.choice(_DAYS_BACK)),
            rng.choice([1.0, 1.0, 0.0, -2.5, round(rng.random(), 3)]),
        )
        return tuple(map(maybe_null, fields))

    def make_death() -> tuple:
        death_date = _REFERENCE_DATE + timedelta(rng.choice([30, 30, 0, -400]))
        return tuple(
            map(maybe_null, (rng.choice([*range(8, 20), 2**40, 999]), death_date, 1))
        )

    def make_line_rows(rows: list[tuple], malformed_lines: list[str]) -> list[tuple]:
        lines = [
            ",".join("" if field is None else str(field) for field in row)
            for row in rows
        ]
        lines += malformed_lines
        rng.shuffle(lines)
        return [
            (i * 3, f"file-{i % 4}.csv", START_TIME, line)
            for i, line in enumerate(lines)
        ]

    def make_features(label: int) -> list[tuple]:
        indices = sorted(
            rng.sample(range(label * 6, 24 + label * 6), rng.randint(1, 6))
        )
        return [(idx, round(rng.uniform(0.01, 1), 6)) for idx in indices]

    def make_sample_line() -> str:
        label = int(rng.random() < 0.4)
        return " ".join(
            [str(label), *(f"{idx}:{value}" for idx, value in make_features(label))]
        )

    def pick_site_id() -> int:
        return rng.choice([1, 1, 1, 1, -2, 2**40, 5])

    def pick_timestamp() -> datetime:
        return START_TIME + timedelta(
            hours=rng.choice([0, 3, 4, 24, 28, 72, 75, 76, 100])
        )

    events = [make_event() for _ in range(900)] + [
        (30, "LAB1", None, None, 1.0),
        (32, *[None] * 4),
    ]
    events += [
        (1, "LAB1", "absurd", _REFERENCE_DATE, float(value)) for value in ("nan", "inf")
    ]
    valid_lines = [make_sample_line() for _ in range(300)]
    samples = [
        (rng.choice(["training"] * 3 + ["testing"]), pick_site_id(), line)
        for line in valid_lines
    ]
    samples += samples[:20] + [("training", 77, "1"), ("testing", 78, "1 2:1")]
    samples += [
        (split, pick_site_id(), line)
        for line in _MALFORMED_SAMPLE_LINES
        for split in _DATASETS
    ]
    rng.shuffle(samples)
    features = [make_features(i % 2) for i in range(100)] + _MALFORMED_VECTORS
    vectors = [
        (
            i,
            maybe_null(rng.choice(_PATIENT_IDS[:12])),
            pick_site_id(),
            pick_timestamp(),
            vector,
        )
        for i, vector in enumerate(features)
    ]
    reviewed_vector_ids = [*range(100, 120), *[3] * 50, *rng.choices(range(110), k=100)]
    rng.shuffle(reviewed_vector_ids)
    feedback = [
        (i, vector_id, pick_timestamp(), rng.choice([0, 0, 0, 1, 1, 1, None, -1]))
        for i, vector_id in enumerate(reviewed_vector_ids)
    ]
    feedback += [(1000 + i, i, pick_timestamp(), 1) for i in range(100, len(features))]
    rows_by_table = {
        "patient_events": events + events[:60],
        "mortality": [make_death() for _ in range(20)]
        + [(None, _REFERENCE_DATE, 1), (6, None, 0)] * 2,
        "event_lines": make_line_rows(
            [make_event() for _ in range(400)], _MALFORMED_EVENT_LINES
        ),
        "mortality_lines": make_line_rows(
            [*(make_death() for _ in range(10)), (6, _REFERENCE_DATE, 1)],
            _MALFORMED_DEATH_LINES,
        ),
        "sample_lines": [(i * 7 - 40, *sample) for i, sample in enumerate(samples)],
        "patient_vectors": vectors + vectors[::5] + [vectors[3]] * 40,
        "physician_feedback": feedback + feedback[::5],
    }
    for table_rows in rows_by_table.values():
        rng.shuffle(table_rows)
    return rows_by_table | make_deployed_model_rows()
