"""Small tables of edge-case values. All data, including the corrupt records, is synthetic."""

from __future__ import annotations

import math
import random
import zipfile
from datetime import datetime, timedelta

from tallygrove.datasets import FAULT_LAYOUT
from tests.support import line_rows, build_zip

TRIAL_HEADER = "Id|Sponsor|Status|Started|Completion|Type|Enrollment|Conditions"
PHARMA_HEADER = '"Company","Parent_Company","Listed_Year","Remark"'
FAULT_HEADER = ",".join(FAULT_LAYOUT.fields)

NAMES = [
    None,
    "",
    " ",
    "Acme",
    "acme",
    "Acmé",
    "Acme ",
    '"Acme"',
    "Acm",
    "Acmme",
    "A😀me",
    "Acem",
    "x",
    "y",
    "xy",
]
NAMES += [
    "Beta, Inc.",
    "beta,  inc.",
    'Big "B" Labs',
    "North | Clinic",
    "back\\slash",
    "ÉCOLE",
    "école",
    "～",
    "😀",
]
NAMES += [f"Clinic {number}" for number in range(12)]
MONTHS = [
    None,
    "",
    "Jan 2021",
    "JAN 2021",
    "feb 2021",
    "Dec 2021",
    "Mar 2020",
    "Feb 2019",
    "Dec 2150",
    "Oct 1582",
]
MONTHS += [
    "March 2021",
    "late 2021",
    "2021",
    " Mar 2021",
    "Mar 2021 ",
    "Mar  2021",
    "Mar 0000",
    "Mar 12021",
]
MONTHS += ["Mar +021", "Foo 2021", "Mar ２０２１", "ſep 2021"]
STATUSES = ["Completed"] * 6 + [
    None,
    "",
    "completed",
    "Completed ",
    "Recruiting",
    "Withdrawn",
]
TYPES = ["Interventional"] * 3 + [None, "", "Observational", "interventional", "a.b`c"]
COUNTS = [
    None,
    "",
    "12",
    " 12 ",
    "+7",
    "-1",
    "0007",
    "12.5",
    "1,200",
    "n/a",
    "2147483647",
    "2147483648",
    "\t3",
    "1e2",
]
CONDITIONS = [
    "",
    " ",
    "Asthma",
    " Asthma",
    "ASTHMA ",
    "Stroke",
    "Fièvre",
    "FIÈVRE",
    " Gout",
    "～",
    "😀",
    "a|b",
]
NUMBERS = [
    "0.5",
    "1",
    "-2.25",
    "+3",
    "1e-3",
    "4E2",
    ".5",
    "5.",
    "0",
    "3000000000",
    "99999999999999999999",
]
INVALID_NUMBERS = [
    "",
    "NaN",
    "nan",
    "Infinity",
    "1e999",
    "OVERLOAD",
    " 1",
    "1 ",
    "1d",
    "0x10",
    "1_0",
    ".",
    "-",
    '"1"',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    trial_files = {
        "a.csv": [TRIAL_HEADER, *_generate_trial_lines(rng, 150)],
        "b.csv": [
            TRIAL_HEADER.lower(),
            *_generate_trial_lines(rng, 80),
            TRIAL_HEADER.lower(),
        ],
        "header only.csv": [TRIAL_HEADER],
        "starts blank.csv": ["", *_generate_trial_lines(rng, 10)],
    }
    fault_files = {
        "mixed.csv": [
            FAULT_HEADER,
            *_generate_fault_lines(rng, 80, NUMBERS * 3 + INVALID_NUMBERS),
        ],
        "numbers.csv": [FAULT_HEADER, *_generate_fault_lines(rng, 3, NUMBERS)],
        "whole.csv": ["a,,a,d", "1,3000000000,NaN", "-2147483648,1,1", "a,,a,d", " "],
    }
    offset_lines = [
        (1000 + line[0], *line[1:])
        for line in line_rows({"c.csv": [PHARMA_HEADER, '"x","y"']}, 40)
    ]
    return {
        "trials": _generate_trials(rng),
        "pharma": _generate_pharma(rng),
        "fault_readings": _generate_readings(rng),
        "trial_lines": _shuffled(rng, line_rows(trial_files)),
        "pharma_lines": line_rows(
            {"a.csv": [PHARMA_HEADER, *_generate_pharma_lines(rng, 40)]}
        )
        + offset_lines,
        "fault_lines": _shuffled(rng, line_rows(fault_files, first_line_no=0)),
        "zip_uploads": _generate_uploads(rng),
    }


def _shuffled(rng: random.Random, rows: list) -> list:
    return rng.sample(rows, len(rows))


def _generate_study(rng: random.Random) -> list[str | None]:
    study_id = rng.choice(
        [None, "", "PENDING", "PENDING", "s1", *[f"S{rng.randrange(70)}"] * 8]
    )
    conditions = rng.choice(
        [None, *[",".join(rng.choices(CONDITIONS, k=rng.randint(1, 4)))] * 5]
    )
    return [
        study_id,
        *map(rng.choice, (NAMES, STATUSES, MONTHS, MONTHS, TYPES, COUNTS)),
        conditions,
    ]


def _generate_trials(rng: random.Random) -> list[tuple]:
    studies = [_generate_study(rng) for _ in range(260)]
    studies.append(
        [
            "long",
            "x",
            "Completed",
            None,
            "Mar 2021\n",
            None,
            "5\n",
            ",".join(f"c{n}" for n in range(140)),
        ]
    )
    # The first timestamp falls in New York's daylight saving gap, so it does not exist there.
    timestamps = [
        datetime(2021, 3, 14, 2) + timedelta(hours=11 * step) for step in range(5)
    ]
    years = ["2019", "2020", "2020", "2021", "2021", "2021", "", " 2021", "study_type"]
    rows = [
        (*study, rng.choice(years), rng.choice(timestamps))
        for study in studies + rng.choices(studies, k=200)
    ]
    rows += [
        ("same", *[None] * 7, year, timestamps[0]) for year in ("2020", "2021", "2021")
    ]
    rows += [
        ("swap", "a", None, *[None] * 5, "2020", timestamps[0]),
        ("swap", None, "a", *[None] * 5, "2021", timestamps[0]),
    ]
    for month in ("Jan 0001", "Apr 0001"):
        rows.append(
            (
                "old",
                "x",
                "Completed",
                None,
                month,
                "only then",
                None,
                None,
                "0001",
                timestamps[0],
            )
        )
    return rows


def _generate_pharma(rng: random.Random) -> list[tuple]:
    edges = [
        ("x", "Acme"),
        ("Acme", "Acme"),
        (None, "Beta, Inc."),
        ("alone", None),
        ("", ""),
        ("ÉCOLE", '"Clinic 3"'),
    ]
    edges += [("y", "Clinic 1"), ("y", "xy"), ("y", "xy"), (None, None), ("q", "😀")]
    edges += [(f"ring {n}", f"ring {(n + 1) % 5}") for n in range(5)]
    edges += [(f"link {n}", f"link {n + 1}") for n in range(40)]
    return [(*edge, rng.choice([None, 2001]), None) for edge in _shuffled(rng, edges)]


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(-20, 280):
        label = rng.choice([0, 0, 0, 1, 1, 1, 1, 0, None, 2])
        sensors = [
            round(rng.gauss(0.4 + 0.3 * (label == 1), 0.2) * 64) / 64 for _ in range(8)
        ]
        sensors += [rng.choice([-0.0, 0.0, -1.5, 2.0]), rng.paretovariate(0.7), 0.1]
        sensors += [None if label == 2 else 1.0 * (i == 3)]
        if rng.random() < 0.25:
            sensors[rng.randrange(12)] = rng.choice(
                [None, math.nan, math.inf, -math.inf]
            )
        if i % 97 == 0:
            sensors = [None] * 12 if i else [0.0] * 10 + [0.1, 0.0]
        base_time = rng.choice(
            [
                datetime(2021, 3, 14, 1),
                datetime(2021, 11, 7),
                datetime(1969, 12, 31, 22),
            ]
        )
        read_at = rng.choice(
            [None, *[base_time + timedelta(minutes=20 * rng.randrange(10))] * 9]
        )
        rows.append(
            (i * 2**33, rng.choice([None, 1, 1, 2, 2**40]), read_at, *sensors, label)
        )
    return _shuffled(rng, rows)


def _quote_field(value: str | None, always: bool = False) -> str:
    if value is not None and (
        always or value.startswith('"') or "|" in value or "\n" in value
    ):
        return '"' + value.replace('"', '""') + '"'
    return value or ""


def _maybe_corrupt_line(
    rng: random.Random, line: str, header: str, separator: str
) -> str:
    truncated = line[: rng.randrange(len(line) + 1)]
    malformed_lines = [
        header,
        "",
        "  ",
        "\t",
        f"{line}{separator}extra",
        f'x{separator}"',
    ]
    return rng.choice([line] * 14 + [truncated] * 3 + malformed_lines)


def _generate_trial_lines(rng: random.Random, count: int) -> list[str]:
    lines = [
        "|".join(
            _quote_field(value, rng.random() < 0.3) for value in _generate_study(rng)
        )
        for _ in range(count)
    ]
    return [_maybe_corrupt_line(rng, line, TRIAL_HEADER, "|") for line in lines] + [
        "#1|carriage\rreturn||||||",
        "|||||||",
    ]


def _generate_pharma_lines(rng: random.Random, count: int) -> list[str]:
    rows = [
        (rng.choice(NAMES), rng.choice(NAMES[:18:3]), rng.choice(COUNTS), "ends in \\")
        for _ in range(count)
    ]
    return [
        _maybe_corrupt_line(
            rng,
            ",".join(_quote_field(value, True) for value in row),
            PHARMA_HEADER,
            ",",
        )
        for row in rows
    ]


def _generate_fault_lines(
    rng: random.Random, count: int, values: list[str]
) -> list[str]:
    return [
        _maybe_corrupt_line(rng, ",".join(rng.choices(values, k=13)), FAULT_HEADER, ",")
        for _ in range(count)
    ]


def _generate_trial_member(rng: random.Random, newline: str) -> str:
    studies = [_generate_study(rng) for _ in range(25)]
    studies += [
        [
            "S1",
            f"two{newline}lines",
            *"abcde",
            f'"{newline}{newline}{TRIAL_HEADER}{newline}"',
        ],
        ["S2", 'odd"quote'],
    ]
    lines = ["|".join(map(_quote_field, study)) for study in studies] + [
        "",
        "  ",
        TRIAL_HEADER,
        "a\rb| |||||||more",
    ]
    return newline.join([TRIAL_HEADER, *_shuffled(rng, lines)]) + rng.choice(
        ["", newline]
    )


def _generate_uploads(rng: random.Random) -> list[tuple]:
    pharma_csv = "\n".join(
        [
            PHARMA_HEADER,
            '"a","Beta, Inc.",,',
            '"b","Big ""B"" Labs"',
            PHARMA_HEADER,
            '"c",',
        ]
    )
    valid_zip = build_zip(
        ("trials_1.csv", _generate_trial_member(rng, "\n")),
        ("docs/", ""),
        ("docs/notes.txt", b"\xff\x00"),
    )
    uncompressed_zip = build_zip(
        ("trials.csv", _generate_trial_member(rng, "\n")),
        ("note", "spoil me"),
        compression=zipfile.ZIP_STORED,
    )
    crlf_csv = _generate_trial_member(rng, "\r\n")
    archives = [
        valid_zip,
        build_zip(
            ("trials_2.csv", crlf_csv),
            ("pharma.csv", pharma_csv),
            ("trials_3.csv", TRIAL_HEADER),
        ),
        valid_zip,
        valid_zip[:-30],
        valid_zip[:-30],
        uncompressed_zip,
        uncompressed_zip.replace(b"spoil me", b"spoilt!!"),
        b"",
        build_zip(),
        build_zip(("only/a/folder/", "")),
        build_zip(("../../escape", "1"), ("/root", "2"), ("..", "3"), ("x" * 300, "")),
        build_zip(("twice", "first"), ("twice", "last")),
        build_zip(
            ("Trials.csv", "h\n1"),
            ("old/trials.csv", "h\n2"),
            ("trials.csv.gz", "h\n3"),
            ("trials_empty.csv", ""),
        ),
    ]
    return [
        (100 - day, f"{day % 4}.zip", datetime(2021, 11, day), data)
        for day, data in enumerate(archives, 1)
    ]
