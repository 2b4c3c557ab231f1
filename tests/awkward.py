"""A small synthetic market dataset with frequent edge cases: ties, duplicates, nulls and malformed text."""

import json
import math
import random
from datetime import date

from tests.helpers import at

CODES = [f"C{number:02d}" for number in range(60)]
EDGE_CASE_CODES = [None, "", " ", "c01", " C02 ", "\tC03", "C04\xa0", "C05.NZ", "É1"]
TICKERS = [f"{code}.AX" for code in CODES] + [
    ".AX",
    "c01.AX",
    "C05.NZ",
    "É1.AX",
    "GONE.AX",
]
INDUSTRIES = ["Ore"] * 5 + [
    "Food, Drink",
    "Food, Drink",
    'Chips "Fabless"',
    "Ore ",
    "ore",
    "Éco",
    None,
]
COMPANY_NAMES = [
    "ALPHA, INC.",
    'BETA "B" LTD',
    "GAMMA A\\S",
    "#DELTA",
    " PADDED ",
    "ÉTÉ 株式会社",
    "ENDS\\",
    None,
    "",
]
EDITION_DATES = [
    date(2025, 1, 10),
    date(2025, 1, 20),
    date(2025, 2, 9),
    date(2025, 3, 1),
]
STRATEGIES = [
    "low_pe_relative_industry",
    "low_pe_absolute",
    "high_market_cap",
    "high_eps",
    "high_dividend_yield",
]
NUMERIC_KEYS = [
    *(
        "trailingPE",
        "forwardPE",
        "marketCap",
        "trailingEps",
        "forwardEps",
        "priceToBook",
        "dividendYield",
    ),
    *("currentPrice", "dividendRate"),
]
EDGE_CASE_VALUES = [
    *(
        "null",
        "0",
        "-0.0",
        "-2",
        "NaN",
        "Infinity",
        "-Infinity",
        "true",
        "false",
        "[4]",
        '{"raw": 4}',
        "1024e3",
    ),
    *(
        '"true"',
        '"Infinity"',
        '" -INF "',
        '"nan"',
        '"-nan"',
        '"n/a"',
        '""',
        '" 12.5 "',
        '"\\t8."',
        '"+2.5E1"',
    ),
    *('".5"', '"1d"', '"0x1p3"', '"1,234"', '"5%"', '"1e400"', '"\\u00a016"'),
]
INVALID_PAYLOADS = [
    None,
    "",
    "{}",
    " {}\n",
    "null",
    "[1, 2]",
    '[{"marketCap": 1}]',
    '{"marketCap": 1',
    "{'marketCap': 1}",
]
INVALID_PAYLOADS += [
    '{"marketCap": 1} and more',
    "<html>busy</html>",
    '{"TrailingPE": 3, "peer": {"trailingPE": 1}}',
]


def generate_tables(seed):
    rng = random.Random(seed)
    return {
        "listings": [
            (row_ord, *_generate_company(rng))
            for row_ord in rng.sample(range(-20, 1000), 150)
        ],
        "listing_lines": list(_generate_listing_lines(rng)),
        "payload_feed": _generate_payload_feed(rng),
        "payload_cache": [
            (n, rng.choice([*TICKERS, None]), _payload(rng))
            for n in rng.sample(range(900), 130)
        ],
        "legacy_cache": [
            (n, rng.choice([*TICKERS, None]), _generate_typed_info(rng))
            for n in rng.sample(range(900), 70)
        ],
        "screen_specs": _specs(rng),
        "run_records": [
            (f"run_{number}", _generate_run_record(rng)) for number in range(80)
        ],
    }


def _generate_company(rng):
    code = rng.choice([rng.choice(CODES)] * 4 + ["C00", rng.choice(EDGE_CASE_CODES)])
    name = rng.choice(COMPANY_NAMES) if rng.random() < 0.15 else f"{code} LTD"
    industry = random.Random(
        code if rng.random() < 0.8 and code else rng.random()
    ).choice(INDUSTRIES)
    return name, code, industry


def _payload(rng):
    if rng.random() < 0.15:
        return rng.choice(INVALID_PAYLOADS)
    fields = {
        key: (
            rng.choice(EDGE_CASE_VALUES)
            if rng.random() < 0.2
            else rng.randint(1, 40) / 2
        )
        for key in NUMERIC_KEYS
        if rng.random() < 0.9
    }
    fields |= rng.choice(
        [
            {},
            {"esg.score": "null", "a:b": '"x"'},
            {"deep": '{"list": [NaN, {"c": " +inf"}]}'},
        ]
    )
    return "{" + ", ".join(f'"{key}": {value}' for key, value in fields.items()) + "}"


def _generate_payload_feed(rng):
    """Generate a skewed feed with a third of the lookups on one ticker and coarse timestamps that often tie."""
    common_payloads = [_payload(rng) for _ in range(2)]
    rows = []
    for fetch_id in rng.sample(range(-50, 5000), 600):
        ticker = "C00.AX" if rng.random() < 0.33 else rng.choice(TICKERS)
        fetch_hour = 12 * rng.randrange(160)
        delay_hours = rng.choice([0, 0, 0, 1, 12, 24, 25, 240, -1])
        payload = rng.choice(
            [
                None,
                rng.choice(common_payloads),
                rng.choice(common_payloads),
                _payload(rng),
                _payload(rng),
            ]
        )
        rows.append(
            (
                fetch_id,
                ticker,
                at(fetch_hour),
                at(fetch_hour + delay_hours),
                rng.choice([None, "timeout"]),
                payload,
            )
        )
    return rows + rng.choices(rows, k=60)


def _generate_listing_lines(rng):
    headers = [
        ["Company name", "ASX code", "GICS industry group"],
        ["Company name", "GICS industry group", "Listing date", "ASX code", "ASX code"],
        ["Company name", "ASX code"],
        ["Company name", "Code"],
        ["company name", "ASX code"],
    ]
    for edition in EDITION_DATES:
        for file_no, (header, n_rows) in enumerate(zip(headers, [60, 25, 5, 3, 3])):
            preamble = rng.sample(
                [
                    "List as of today",
                    "",
                    " Company name changes",
                    "COMPANY NAME,ASX CODE",
                ],
                2,
            )
            body = [_generate_listing_record(rng, header) for _ in range(n_rows)]
            line_ending = rng.choice(["", "\r"])
            lines = [
                *preamble[: rng.randrange(3)],
                rng.choice(["", "\ufeff"]) + _format_csv_row(rng, header),
                *body,
            ]
            for line_no, line in enumerate(lines, 1):
                yield edition, f"list_{file_no}.csv", line_no, line + line_ending


def _generate_listing_record(rng, header):
    name, code, industry = _generate_company(rng)
    values_by_column = {
        "Company name": name,
        "ASX code": code,
        "GICS industry group": industry,
    }
    fields = [
        values_by_column.get(column) or rng.choice(["", "N/A", "null", "#N/A N/A"])
        for column in header
    ]
    line = _format_csv_row(rng, fields)
    malformed_lines = [
        " \t",
        "",
        _format_csv_row(rng, fields[:-1]),
        f"{line},extra",
        f'"cut off,{code}',
        f'5" DISKS,{code}',
        '"a"b,c',
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.15 else line


def _format_csv_row(rng, fields):
    def maybe_quote(field):
        return (
            '"' + field.replace('"', '""') + '"'
            if set(field) & set(',"') or rng.random() < 0.3
            else field
        )

    return ",".join(map(maybe_quote, fields))


def _generate_typed_info(rng):
    def generate_double():
        return rng.choice(
            [None, math.nan, math.inf, -math.inf, 0.0, -3.0, 1.5, 12.0, 1e-7, 1e22]
        )

    double_fields = [
        "trailingPE",
        "forwardPE",
        "trailingEps",
        "forwardEps",
        "priceToBook",
        "dividendYield",
    ]
    info = {
        "longName": rng.choice([*COMPANY_NAMES, " Infinity", "NaN bread"]),
        **{key: generate_double() for key in double_fields},
        "marketCap": rng.choice([None, 0, 5_000_000_000]),
        "exDividendDate": rng.choice([None, date(2024, 2, 29)]),
        "lastTradeTime": rng.choice([None, at(0), at(23.123456789)]),
        "recentCloses": rng.choice([None, [], [generate_double(), generate_double()]]),
        "companyOfficers": rng.choice(
            [None, [None, {"title": "nan", "totalPay": generate_double()}]]
        ),
    }
    return rng.choice([None] + [info] * 9)


def _specs(rng):
    limits = [None, 0, -1, 1, 3, 50, 5000]
    profile_strategies = [
        (profile_id, rng.choice(STRATEGIES))
        for profile_id in range(1, 7)
        for _ in range(3)
    ]
    profile_strategies += [(5, None), (5, "high_momentum"), (6, "High_EPS ")]
    spec_ids = rng.sample(range(100), len(profile_strategies))
    specs = [
        (spec_id, *pair, rng.choice(limits), rng.choice(limits))
        for spec_id, pair in zip(spec_ids, profile_strategies)
    ]
    return [*specs, (100, 7, "high_eps", 0, None)]


def _generate_run_record(rng):
    def maybe_corrupt(value):
        return (
            value
            if rng.random() < 0.8
            else rng.choice([None, "7", "true", 2.5, 3, True, [], {}, "[1]"])
        )

    start_times = [
        at(rng.randrange(12)).isoformat(),
        "2025-01-01T14:30:00.000001+09:30",
        "2025-01-01T03:00:00Z",
    ]
    record = {
        "status": maybe_corrupt(
            rng.choice(["success", "success", "error", "running", "Success"])
        ),
        "start_utc": maybe_corrupt(
            rng.choice(
                [
                    *start_times * 3,
                    "2025-02-30T00:00:00+00:00",
                    "2025-01-01T00:00:00",
                    "now",
                ]
            )
        ),
        "duration_seconds": maybe_corrupt(rng.choice([1.25, 4])),
        "config": maybe_corrupt({"cache_enabled": maybe_corrupt(False)}),
        "counts": maybe_corrupt(
            {"tickers_loaded": maybe_corrupt(10), "selected_rows": maybe_corrupt(0)}
        ),
        "output_files": maybe_corrupt(["a", None, ["b", "c"]]),
        "error": maybe_corrupt(
            {"type": maybe_corrupt("OSError"), "message": 'line one\n"two"'}
        ),
    }
    text = json.dumps(record, indent=2)
    return rng.choice([None, text[:-3], f"[{text}]"] + [text] * 20)
