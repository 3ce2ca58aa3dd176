"""Small synthetic input tables for the tests, with many deliberately malformed values."""

import csv
import io
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rxtrends.domain import SWAPPED_YEARS
from rxtrends.sources.schemas import (
    PRODUCT_COLUMNS,
    REPORT_COLUMNS,
    REPORT_HEADERS,
    TABLE_SCHEMAS,
)

YEARS = range(1992, 2019)
SYNTHETIC_TABLE_SCHEMAS = TABLE_SCHEMAS | {
    "state_population": {"state": "string"} | {f"y{y}": "bigint" for y in YEARS[::-1]}
}

STATES = [
    "AA",
    "aa",
    "BB",
    " B",
    "",
    'C,"C',
    "D.D",
    "source",
    "É",
    "XX",
    "E1",
    "E2",
    "E3",
    "E4",
]
OPIOID_NDCS = [f"00406{product:04d}05" for product in range(95, 109)]
NONOPIOID_NDCS = [
    f"12345{product:04d}01" for product in range(994, 1006)
] + OPIOID_NDCS[:2]
UNLISTED_NDCS = ["99999011111", "00012345678", "01234509941"]

_EDGE_CASE_NUMBERS = [
    None,
    "",
    " 7 ",
    ".5",
    "5.",
    "+1.2E3",
    "-4",
    "0",
    "1,250.00",
    "NaN",
    "5d",
    "1e999",
    "3\n",
    "٣",
]
_EDGE_CASE_FLAGS = [None, "true", "TRUE", "False", " true", ""]
_EDGE_CASE_NDCS = [
    None,
    "",
    "0",
    "406-95-05",
    "406009505 ",
    "000406009505",
    "4.06E+08",
    "+406009505",
    "٤٠٦",
]
_EDGE_CASE_NDC_SEGMENTS = [None, "", "0", "1", "x1", "123456", " 1"]
_EDGE_CASE_YEARS = [
    "97",
    "2O14",
    "2010.0",
    "2014\n",
    " 2014",
    "",
    "Year",
    "0097",
    "9999",
]
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def to_arrow_table(column_types: dict[str, str], rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Append one Parquet file to each of the given tables in a data directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(
            to_arrow_table(SYNTHETIC_TABLE_SCHEMAS[name], rows),
            table_dir / f"{file_index}.parquet",
        )
    return str(data_dir)


def write_files(base_dir: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(base_dir)


def make_report(
    ndc: str,
    state: str,
    year: int,
    units: object,
    flag: str | None = "false",
    **overrides,
) -> dict:
    """Build a raw report row, swapping the suppression flag and units for SWAPPED_YEARS."""
    values = [flag, None if units is None else str(units)]
    flag_column, units_column = values[::-1] if year in SWAPPED_YEARS else values
    row = dict.fromkeys(REPORT_COLUMNS) | {
        "utilization_type": "FFSU",
        "state": state,
        "labeler_code": ndc[:5],
        "product_code": ndc[5:9],
        "package_size": ndc[9:],
        "year": str(year),
        "quarter": "1",
        "suppression_used": flag_column,
        "units": units_column,
        "location": "(1.5, -2.5)",
        "ndc": ndc,
    }
    return row | overrides


def to_csv_line(values, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_report_csv_lines(
    reports: list[dict], columns: tuple[str, ...] = REPORT_COLUMNS
) -> list[str]:
    return [
        to_csv_line([row[name] for name in columns])
        for row in [REPORT_HEADERS, *reports]
    ]


def make_product_csv_line(code: str, **overrides: str) -> str:
    values = (
        dict.fromkeys(PRODUCT_COLUMNS, "N/A") | {"ndc_package_code": code} | overrides
    )
    return to_csv_line(values.values(), csv.QUOTE_ALL)


def package_code(ndc: str) -> str:
    return f"{int(ndc[:5])}-{int(ndc[5:9]):03d}-{int(ndc[9:])}"


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    reports = _make_random_reports(rng, 1500) + _make_edge_case_series_reports()
    return {
        "utilization": reports + reports[:40],
        "utilization_lines": to_line_records(make_edge_case_report_files()),
        "restatements": _make_restatements(rng, reports),
        "opioid_catalog": _make_opioid_catalog(),
        "product_catalog": _make_product_catalog(),
        "catalog_lines": to_line_records(make_edge_case_drug_list_files()),
        "series_lines": _make_series_lines(rng),
        "pair_lines": _make_pair_lines(random.Random(11)),
        "state_population": _make_population(rng),
    }


def make_edge_case_report_files() -> dict[str, list[str]]:
    rows = [
        row
        for row in _make_random_reports(random.Random(3), 400)
        if "\n" not in to_csv_line(row.values())
    ]
    valid_line = to_csv_line(make_report(OPIOID_NDCS[0], "AA", 2015, 8).values())
    edge_case_lines = [
        "",
        valid_line[:30],
        valid_line + ",extra",
        valid_line.replace('"', "", 1),
        valid_line.replace("FFSU", 'FF"S"U'),
        valid_line.replace("FFSU", '"FFSU" '),
        valid_line.replace("2015", '"2015"'),
        valid_line.replace("2015", '"20,15"'),
        "#" + valid_line,
        valid_line,
        valid_line,
        *make_report_csv_lines([]),
    ]
    standard_lines = make_report_csv_lines(rows[:200])
    reordered_lines = make_report_csv_lines(rows[200:300], REPORT_COLUMNS[::-1])
    return {
        "a/plain.csv": standard_lines + edge_case_lines,
        "a/b c+d/marked.csv": [
            "\ufeff" + standard_lines[0].lower(),
            *standard_lines[1:30],
        ],
        "moved.csv": reordered_lines,
        "twice_named.csv": make_report_csv_lines(
            rows[300:340], (*REPORT_COLUMNS, "state")
        ),
        "no_code.csv": make_report_csv_lines(rows[340:], REPORT_COLUMNS[:-1]),
        "headless.csv": [valid_line, valid_line],
        "only_header.csv": make_report_csv_lines([]),
    }


def make_edge_case_drug_list_files() -> dict[str, list[str]]:
    dates = [
        "02/29/2000",
        "02/30/2015",
        "20150101",
        "1/1/2015",
        "01/01/0000",
        "13/01/2015",
        "",
    ]
    product_lines = [
        make_product_csv_line(
            "99999-111-11",
            start_marketing_date=date,
            labeler_name='A, "B" GmbH',
            strength="\u00a0 ",
        )
        for date in dates
    ]
    return {
        "opioid/a.csv": [
            "\ufeffNDC,Drug,Strength,Factor",
            "12345678,New,1,2",
            "",
            "1,2,3",
            '"1,a,2,3',
        ],
        "opioid/b/b.csv": [
            "\ufeff12345678,Newer, 2 ,x",
            f'"{OPIOID_NDCS[0]}","A, B",,.5',
            " 5,Spaced,1,1",
        ],
        "nonopioid/one.csv": [
            make_product_csv_line("NDC Package Code"),
            *product_lines,
            make_product_csv_line("1-2-345"),
            make_product_csv_line("1-2-3-4"),
            product_lines[0][:-9],
        ],
        "other/opioid/c.csv": ["77,Elsewhere,1,1"],
    }


def _make_random_reports(rng: random.Random, count: int) -> list[dict]:
    def maybe_inject(edge_cases: list, default: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    rows = []
    for _ in range(count):
        is_hot_key = rng.random() < 0.33
        ndc = (
            OPIOID_NDCS[3]
            if is_hot_key
            else rng.choice(OPIOID_NDCS + NONOPIOID_NDCS + UNLISTED_NDCS)
        )
        row = make_report(
            ndc,
            rng.choice(STATES + STATES[:3] * 4),
            rng.choice([*range(1990, 2021), 2000, 2000, 2015, 2015]),
            maybe_inject(_EDGE_CASE_NUMBERS, round(rng.lognormvariate(5, 1.5), 3)),
            maybe_inject(_EDGE_CASE_FLAGS, "false"),
            utilization_type=rng.choice(["FFSU", "MCOU"]),
            quarter=maybe_inject(["0", "5", "Q3", "01"], rng.choice("1234")),
            product_name=maybe_inject(
                [None, 'a "b", c\\', "é" * 3000], f"NAME{ndc[:7]}"
            ),
            prescriptions=maybe_inject(_EDGE_CASE_NUMBERS, str(rng.randint(11, 40))),
            total_amount=maybe_inject(["$5", "0", None], "120.50"),
        )
        row["year"] = maybe_inject(_EDGE_CASE_YEARS, row["year"])
        row["ndc"] = maybe_inject(_EDGE_CASE_NDCS, rng.choice([ndc, ndc.lstrip("0")]))
        row["package_size"] = maybe_inject(_EDGE_CASE_NDC_SEGMENTS, row["package_size"])
        rows.append(row)
    return rows


def _make_edge_case_series_reports() -> list[dict]:
    """Build reports for constant, linear, zero-sum, negative, out-of-range, tied and proportional series."""
    series = [
        dict.fromkeys(YEARS, 2.5),
        {year: 4 * (year - 1990) for year in YEARS},
        {year: 2030 - year for year in YEARS},
        {year: 1980 - year for year in YEARS},
        {2003: 9, 2004: -9},
        {1991: 50},
        {2011: 900_000},
        {2011: 900_000},
        {2011: 3},
    ]
    return [
        make_report(f"{series_id:011d}", "BB", year, units)
        for series_id, units_by_year in enumerate(series, 1)
        for year, units in units_by_year.items()
    ]


def _make_opioid_catalog() -> list[dict]:
    entries = [
        (ndc.lstrip("0"), ["Alpha", " alpha ", "BÉTA", None, ""][i % 5], i, 1.5)
        for i, ndc in enumerate(OPIOID_NDCS)
    ]
    entries += [(str(series_id), "Special", None, 1.0) for series_id in range(1, 10)]
    entries += [(code, "Odd", 1.0, 1.0) for code in _EDGE_CASE_NDCS]
    entries += [
        (OPIOID_NDCS[1], "Other", math.nan, 1.0),
        (OPIOID_NDCS[2], None, math.inf, 2.0),
        ("555", "Unused", 1.0, None),
    ]
    return [
        dict(zip(SYNTHETIC_TABLE_SCHEMAS["opioid_catalog"], entry))
        for entry in entries + entries[:3]
    ]


def _make_product_catalog() -> list[dict]:
    codes = [
        *map(package_code, NONOPIOID_NDCS),
        "0-0-1",
        "0-0-3",
        "12-3456-78x",
        "12345678",
        None,
        "1--1",
        "1-1-1-1",
    ]
    return [
        {"ndc_package_code": code, "list_name": ["Gamma", "gamma ", "delta"][i % 3]}
        for i, code in enumerate(codes + codes[:2])
    ]


def _make_restatements(rng: random.Random, reports: list[dict]) -> list[dict]:
    start = datetime(2019, 7, 30, 23, tzinfo=timezone.utc)
    target_reports = [row for row in reports[:60] if row["year"].isdigit()] + [
        make_report("555", "AA", 2015, 1),
        make_report("0", "XX", 2015, 1),
    ]
    events = []
    for event_id in range(300):
        row, submitted_at = rng.choice(target_reports), start + timedelta(
            hours=12 * rng.randint(0, 6)
        )
        delay = timedelta(seconds=rng.choice([5, 86_400, 86_400.001, 3e6]))
        events.append(
            {
                "restatement_id": event_id,
                "submitted_at": submitted_at,
                "received_at": submitted_at + delay,
                "change_type": rng.choice("UUUUUUDDu?"),
                "utilization_type": row["utilization_type"],
                "state": row["state"],
                "ndc": row["ndc"],
                "year": int(row["year"]),
                "quarter": rng.choice([int(row["quarter"][-1])] * 4 + [0, 2, 5]),
                "suppression_used": rng.choice([False, False, False, None, True]),
                "units": rng.choice(
                    [event_id, event_id, event_id, -1.5, None, math.nan, math.inf]
                ),
            }
        )
    return events + events[::9]


def _make_series_lines(rng: random.Random) -> list[dict]:
    def make_values(count: int) -> str:
        slope = rng.uniform(-40, 40)
        return ",".join(
            str(max(round(500 + slope * i + rng.gauss(0, 60), 3), 0.0))
            for i in range(count)
        )

    edge_case_values = [
        "",
        "1,,3",
        "1,NaN",
        "1,1e999",
        "1e999,1",
        "0,0,0",
        "2,2,2,,",
        "1,-2,1",
        "-1,-5,-2",
        " 1 ,2.,.3E1",
        "7",
        "1E12,1000000000001,1000000000003",
    ]
    lines = []
    for folder in (
        "opioid_national",
        "nonopioid_national",
        "opioid_state",
        "nonopioid_state",
    ):
        keys = [
            f"{n},{['AA', 'aa', 'B B'][n % 3]}" if "state" in folder else str(n)
            for n in range(16)
        ]
        lines += [(folder, 1992, f"{key},{make_values(27)}") for key in keys]
        lines += [(folder, 2011, f"{key},{make_values(8)},") for key in keys[:4]]
        lines += [(folder, 2016, f"{keys[0]},{text}") for text in edge_case_values]
        lines += [(folder, 2018, f"{keys[n]},9E9") for n in (9, 10, 10)]
        lines += [
            (folder, 1992, text)
            for text in ("", ",", ",1,2", "5,,1", "5,ZZ,1,2", "5,1,2")
        ]
    return [
        dict(zip(SYNTHETIC_TABLE_SCHEMAS["series_lines"], (100 - i, *line)))
        for i, line in enumerate(lines)
    ]


def _make_pair_lines(rng: random.Random) -> list[dict]:
    keys = ["9", "10", "09", "KA", "ka", "É", "9 KA", '"', "", "9,KA", "10,KA", "9,ka"]
    values = [
        "-0.9",
        "-.90",
        " -9E-1 ",
        "-0.89",
        "-1.5",
        "0",
        "-0.0",
        "NaN",
        "n/a",
        "",
        "1e999",
    ]
    lines = []
    for line_id in range(500):
        fields = [*rng.choices(keys, k=2), rng.choice(values)]
        line = ",".join(fields) + "\t" * rng.randrange(3)
        lines.append((line_id, f"study_{line_id % 3}", f"part-{line_id % 2}", line))
    return [
        dict(zip(SYNTHETIC_TABLE_SCHEMAS["pair_lines"], line))
        for line in [*lines, (500, "bad", "part-0", "")]
    ]


def _make_population(rng: random.Random) -> list[dict]:
    rows = [
        {"state": state} | {f"y{year}": rng.randint(1000, 2000) for year in YEARS}
        for state in [*STATES[:8], "ZZ"]
    ]
    rows[0] |= {"y2000": 1500, "y2015": 1500}
    rows[1] |= {"y2000": None, "y2001": 0}
    return rows


def to_line_records(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
