"""Test dataset generators. All names, IDs and corrupted values are synthetic."""

import math
import random
from datetime import timedelta

from rxlake.schemas import RAW_TEXT_COLUMNS, REQUIRED_COLUMNS
from tests.helpers import START, claim, csv_text, file_lines, npi, update

PHARMACY_CHAIN_ID = 999

DRUGS = [
    ("Brandol", "Genol"),
    ("Genol", "genol"),
    ("Brandol", "Genol HCl"),
    ("Linkex", "Genol HCl"),
    ("Linkex", "Génol Forte"),
    ("Costlix", "Raromab"),
    ("Plainex", "Plainex"),
    ("Shotix", "Flu Vac/Adj"),
    ("Flu Vaccine", "Flu  Vaccine"),
    ("Decoy", "Vac2 X_Tox"),
    ("Boostal", "Zoster Ge/As01b"),
]
SPECIALTIES = [
    "Heart Care",
    "Heart Care",
    "heart care",
    "Skin Care",
    "Unknown",
    None,
    "Éye Care",
]
STATES = ["CT", "CT", "RI", "DE", "NY", "TX", "ri", " CT", None]

INVALID_IDS = [
    None,
    "",
    "  ",
    "123",
    "12345678901",
    "12345abcde",
    "\t0000000001",
    "０" * 10,
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "\tTabbed",
    " two  spaces ",
    'Say "hi", O\\K',
    "a\u00a0b",
    "x" * 3000,
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "n/a",
    "<11",
    "$5",
    "NaN",
    "Infinity",
    "-3",
    "0",
    "1e400",
    "12d",
    "1_0",
]
PARSEABLE_NUMBERS = [
    "1,234",
    " 15.0 ",
    "12.7",
    "+20",
    "1250E-2",
    ".5",
    "7.",
    "5000000000",
]


def _corrupt_row(rng, row):
    column = rng.choice(REQUIRED_COLUMNS)
    if column == "prscrbr_npi":
        return {**row, column: rng.choice([*INVALID_IDS, f" {row[column]} "])}
    choices = (
        EDGE_CASE_NUMBERS + PARSEABLE_NUMBERS
        if column.startswith("tot_")
        else EDGE_CASE_TEXTS
    )
    return {**row, column: rng.choice(choices)}


def _make_edge_case_year(rng, year):
    """Generate a year of claims with many cost ties, skewed so one prescriber has a third of the rows."""
    rows = []
    for prescriber_id in rng.sample(range(1, 71), 55):
        attributes = {
            "prscrbr_type": SPECIALTIES[prescriber_id % 7],
            "prscrbr_state_abrvtn": STATES[prescriber_id % 9],
        }
        for brand, generic in rng.sample(DRUGS, rng.randint(1, 5)):
            state_override = (
                {"prscrbr_state_abrvtn": rng.choice(STATES)}
                if rng.random() < 0.2
                else {}
            )
            cost = rng.choice(
                [
                    0,
                    10.1,
                    10.1,
                    20.2,
                    99.995,
                    prescriber_id * 31.7,
                    prescriber_id * prescriber_id * 7.03,
                ]
            )
            claim_count = str(rng.choice([11, 11, 12, 40]))
            rows.append(
                claim(
                    prescriber_id,
                    year,
                    brand,
                    generic,
                    claim_count,
                    f"{cost:.3f}",
                    **attributes | state_override,
                )
            )
    for outlet in range(len(rows) // 2):
        location = {
            "prscrbr_city": f"Outlet {outlet}",
            "prscrbr_state_abrvtn": rng.choice(STATES),
        }
        rows.append(
            claim(
                PHARMACY_CHAIN_ID,
                year,
                *rng.choice(DRUGS[6:9]),
                cost=f"{outlet}.25",
                **location,
            )
        )
    rows += [_corrupt_row(rng, row) for row in rng.sample(rows, 70)]
    rows += rng.choices(rows, k=25)
    rows += [{**row, "brnd_name": f" {row['brnd_name']}".lower()} for row in rows[:5]]
    return [*rows, dict.fromkeys(RAW_TEXT_COLUMNS) | {"file_year": year}]


def _make_edge_case_updates(rng, raw_claims):
    """Generate several updates per claim, with timestamp ties, late arrivals, duplicates and unmatched keys."""
    targets = rng.sample(raw_claims, 60) + [
        claim(500 + n, 2024, cost="90000") for n in range(9)
    ]
    updates = []
    for update_id in rng.sample(range(10_000), 200):
        fields = rng.choice(targets) | {
            "tot_drug_cst": rng.choice(["1", "77777.77", "-2", "n/a"])
        }
        delay = timedelta(hours=rng.choice([0, 1, 24, 25, 300]))
        event = update(update_id, rng.randrange(6) / 2, rng.random() < 0.25, delay)
        updates.append(event | fields)
    return updates + updates[:15]


def _make_edge_case_files(rng, year):
    rows = [
        {
            name: value and value.replace(",", "").replace('"', "")
            for name, value in row.items()
        }
        for row in (
            dict(row, file_year=None) for row in _make_edge_case_year(rng, year)
        )
    ]
    header = ",".join(RAW_TEXT_COLUMNS)
    edge_case_lines = [
        "  ",
        header,
        '0000000007,"Quoted, ""twice""",Back\\slash,"",CT,Skin Care,Brandol,Genol,12,1,1,5,,',
        '0000000008,"never closed,Pat,Testville',
        "0000000009,Short",
        "0000000010,Too,many,fields,CT,Skin Care,Brandol,Genol,12,1,1,5,,,x,y",
        "#0000000011,not a comment",
        ",,,",
        "\t",
        " \t ",
    ]
    reordered_csv = csv_text(
        [row | {"Src_Flag": "Y"} for row in rows[150:]],
        ["Src_Flag", *reversed(RAW_TEXT_COLUMNS)],
    )
    return [
        *file_lines(
            f"a {year}%.csv",
            year,
            "\n" + csv_text(rows[:150]) + "\n".join(edge_case_lines * 2),
        ),
        *file_lines(f"b+{year}.csv", year, reordered_csv),
        *file_lines(f"header_only_{year}.csv", year, header.upper()),
        *file_lines(f"blank_{year}.csv", year, " \n"),
    ]


def _make_edge_case_quality_log(rng):
    log = [
        {
            "stage": stage,
            "check_name": name,
            "check_value": float(rng.randrange(4)),
            "threshold": 0.0,
            "passed": rng.random() < 0.5,
            "file_year": year,
            "checked_at": START + timedelta(hours=run),
        }
        for year, run_count in [(2022, 1), (2023, 40), (2024, 2)]
        for stage in ("before_cleaning", "after_cleaning")
        for name in ("duplicate_keys", "Duplicate_keys", "null_rate:npi")
        for run in range(run_count)
    ]
    return rng.sample(log, len(log)) + [log[7]] * 120


def _make_edge_case_model_runs(rng):
    metrics = [None, math.nan, -0.1, 1.5, 0.0, 0.8, 0.8, 0.9, 0.9, 1.0]
    return [
        {
            "run_id": run_id,
            "run_name": f"run {run_id}",
            "started_at": START,
            "model_name": rng.choice(
                ["baseline", "logistic_regression", "other", None]
            ),
            "feature_year": rng.choice([2022, 2023, 2023, None]),
            "label_year": 2024,
            "states": rng.choice(["ALL", "CT,RI", "RI,CT", None]),
            "hyperparams": rng.choice(
                [None, [], [{"param": "maxIter", "setting": "5"}]]
            ),
            "auroc": rng.choice(metrics),
            "precision_at_top_10pct": rng.choice(metrics),
        }
        for run_id in rng.sample(range(1000), 150)
    ]


def make_edge_case_tables():
    """Build small tables with nulls, duplicates, ties, malformed values, a missing year and an all-invalid year."""
    rng = random.Random(7)
    raw_claims = [
        row
        for year in (2019, 2021, 2022, 2023, 2024)
        for row in _make_edge_case_year(rng, year)
    ]
    raw_claims.append(claim(1, 2017, cost="n/a"))
    claims_2023 = [row for row in raw_claims if row["file_year"] == 2023]
    reissued_claims = [
        *claims_2023[30:],
        *[_corrupt_row(rng, row) for row in claims_2023[:60]],
        claim(1, 2021, cost="botched"),
        claim(1, 2020),
    ]
    legacy_csv = csv_text([claim()], REQUIRED_COLUMNS[:-1]).upper()
    return {
        "raw_claims": raw_claims,
        "reissued_claims": reissued_claims,
        "claim_updates": _make_edge_case_updates(rng, raw_claims),
        "claim_files": [
            *file_lines("old.csv", 2022, legacy_csv),
            *_make_edge_case_files(rng, 2023),
            *_make_edge_case_files(rng, 2024),
        ],
        "quality_log": _make_edge_case_quality_log(rng),
        "model_runs": _make_edge_case_model_runs(rng),
    }


def _make_prescriber_history(rng, prescriber_id):
    """Yield yearly claims whose brand spend follows a per-prescriber baseline plus noise."""
    baseline = rng.gauss(0, 1.5)
    has_brands = rng.random() < 0.65
    specialty = (
        f"Rare {prescriber_id}" if prescriber_id % 97 == 0 else rng.choice(SPECIALTIES)
    )
    attributes = {"prscrbr_type": specialty, "prscrbr_state_abrvtn": rng.choice(STATES)}
    for year in (2022, 2023, 2024):
        if rng.random() < 0.05:
            continue
        claim_count = 11 + int(rng.lognormvariate(3 + baseline / 3, 0.3))
        cost = 0 if prescriber_id % 50 == 0 else claim_count * rng.uniform(4, 9)
        yield claim(
            prescriber_id,
            year,
            "Plainex",
            "Plainex",
            str(claim_count),
            f"{cost:.2f}",
            **attributes,
        )
        if has_brands:
            cost = rng.lognormvariate(8 + baseline, 0.5)
            yield claim(
                prescriber_id,
                year,
                claims=str(11 + int(cost / 400)),
                cost=f"{cost:.2f}",
                **attributes,
            )


def make_population_tables():
    """Build tables with enough prescribers to train the models, including invalid and duplicate rows."""
    rng = random.Random(11)
    raw_claims = [
        row
        for prescriber_id in range(1, 5001)
        for row in _make_prescriber_history(rng, prescriber_id)
    ]
    raw_claims += rng.sample(raw_claims, 200) + [
        claim(invalid_id, 2023) for invalid_id in INVALID_IDS
    ]
    raw_claims += [claim(npi(7), 2024, cost="NaN"), claim(npi(8), 2023, claims="0")]
    csv_by_year = {
        year: csv_text(row for row in raw_claims if row["file_year"] == year)
        for year in (2023, 2024)
    }
    lines = [
        line
        for year, text in csv_by_year.items()
        for line in file_lines(f"{year}.csv", year, text)
    ]
    return {
        "raw_claims": raw_claims,
        "claim_files": lines,
        "model_runs": _make_edge_case_model_runs(rng),
    }
