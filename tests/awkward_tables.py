"""Small edge-case input tables with nulls, duplicates, ties, malformed strings and skewed keys.

All names, tax IDs and corrupt documents are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, time

from tests.support import days_ago, document

SKEWED_LEAD_ID = "L007"
LEAD_IDS = [f"L{number:03d}" for number in range(120)] + [
    "",
    " L001",
    "l001",
    "Lé",
    "L😀",
    "L￮",
]
EDGE_CASE_STRINGS = [None, "", " ", 'a,"b"\\', "x\r\ny", "ÇÃO", "\\N"]

EVENT_TYPES = "CALL_ANSWERED CALL_MISSED QUOTE_VIEWED PROPOSAL_SENT EMAIL_OPENED EMAIL_CLICKED PORTAL_LOGIN"
CHANNELS = "PHONE EMAIL PORTAL WHATSAPP SMS"
PRODUCTS = "AUTO BUSINESS HEALTH HOME LIFE TRAVEL PET"
STATUSES = (
    "NEW NEW CONTACTED QUOTED NEGOTIATING QUOTED DISQUALIFIED CONVERTED OPTED_OUT"
)
TIMESTAMP_SUFFIXES = [
    "T06:00:00Z",
    " 06:00:00",
    "T23:30:00-03:00",
    "T00:30:00.25+0200",
    " 00:00:00",
]
SCORES = [
    -0.02,
    -0.01,
    0,
    0.1,
    0.18,
    0.3,
    0.42,
    0.5000005,
    0.5000015,
    0.7,
    1,
    1.01,
    1.02,
]
EDGE_CASE_SCORES = ["0.5", "5e-1", " 0.5", "0,5", "NaN", None, [0.5], True]
MALFORMED_DOCUMENTS = [
    None,
    "",
    "{",
    "[]",
    "7",
    "null",
    "{}",
    document("L001", 0.9) + " x",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_code(codes: str) -> str | None:
        clean_code = choice(codes.split())
        return (
            clean_code
            if rng.random() < 0.8
            else choice([*EDGE_CASE_STRINGS, clean_code.lower(), f"{clean_code} "])
        )

    def skewed_choice(hot_value: object, other_values: list) -> object:
        return hot_value if rng.random() < 1 / 3 else choice(other_values)

    def random_lead_id() -> str | None:
        return skewed_choice(SKEWED_LEAD_ID, [*LEAD_IDS[5:], None, "unknown"])

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        all_rows = rows + rng.sample(rows, len(rows) // 10)
        rng.shuffle(all_rows)
        return all_rows

    def generate_event() -> tuple:
        age_days = choice(
            [rng.randint(-2, 12), rng.randint(-2, 110), 7, 8, 30, 31, 90, 91]
        )
        load_date = days_ago(age_days - choice([0, 0, 0, 1, 5, 95]))
        loaded_at = datetime.combine(
            load_date, time(choice([0, 9, 15, 23]), 0, 0, choice([0, 123456]))
        )
        event_date = choice([days_ago(age_days)] * 20 + [None, days_ago(-365)])
        return (
            random_lead_id(),
            event_date,
            random_code(EVENT_TYPES),
            random_code(CHANNELS),
            loaded_at,
        )

    def generate_prediction(age_days: int) -> tuple:
        time_suffix = choice(TIMESTAMP_SUFFIXES)
        timestamp = choice(
            [f"{days_ago(age_days)}{time_suffix}"] * 20
            + ["30/01/2024", "2024-02-30T06:00:00Z"]
        )
        score = choice(
            [skewed_choice(0.7, SCORES)] * 6
            + [round(rng.random(), 3), choice(EDGE_CASE_SCORES)]
        )
        version = choice(["m1", "m1", "m2", "m2", "é", "{m}", 12, None, {"name": "m1"}])
        return (document(random_lead_id(), score, timestamp, version),)

    def generate_csv_line() -> str:
        fields = [
            choice([*LEAD_IDS[:20], "N1", '"N,""2"', '""', 'N"3', '"N4']),
            choice(["2024-01-29"] * 6 + ["", '"2024-01-01"', "2024-02-30", "2024-1-1"]),
            choice(["3"] * 9 + ["", "-1", "+1", " 1", "9223372036854775808"]),
            choice(["10.5"] * 9 + ["", "-7", "1e3", '"1,5"', "1,5", "5."]),
            choice(["0", "1", "", '""', "0", "1", "2"]),
        ]
        return ",".join(fields)

    def generate_call(call_id: int) -> tuple:
        called_at = datetime.combine(
            days_ago(rng.randint(-9, 12)), time(choice([0, 3, 9, 12, 21, 23]))
        )
        outcome = random_code("CALL_ANSWERED CALL_MISSED CALL_MISSED VOICEMAIL_LEFT")
        return (
            call_id,
            random_lead_id(),
            choice([called_at] * 9 + [called_at.replace(second=59), None]),
            outcome,
        )

    customer_id_by_lead = {
        lead_id: skewed_choice(3, [*range(100), None, 999]) for lead_id in LEAD_IDS
    }
    header = "lead_id,last_contact_date,n_contacts_total,total_premium_brl,converted"
    return {
        "leads": [
            (
                lead_id,
                choice(
                    [None, *map(days_ago, [-1, 0, 1, 7, 8, 30, 90, 180, 730, 5000])]
                ),
                choice([None, -2, 0, 1, 3, 7, 15, 50, 2**62]),
                choice(
                    [None, math.nan, -5.0, 0.0, 499.99, 500.0, 2000.0, 5000.0, 15000.0]
                ),
                choice([None, 0, 0, 0, 0, 1, 1, 2]),
            )
            for lead_id in LEAD_IDS[2:]
        ],
        "lead_events": add_duplicates([generate_event() for _ in range(2500)]),
        "lead_products": add_duplicates(
            [
                (random_lead_id(), random_code(PRODUCTS), choice([1, 1, 0, 2, None]))
                for _ in range(500)
            ]
        ),
        "lead_crm": add_duplicates(
            [
                (
                    lead_id,
                    random_code("CORPORATE INDIVIDUAL SME"),
                    random_code(
                        "BROKER_REFERRAL COLD_OUTBOUND CROSS_SELL DIGITAL_CAMPAIGN RETENTION"
                    ),
                    random_code("SP RJ"),
                    choice([None, -1, 0, 25, 26, 45, 60, 120, 121]),
                    random_code("A B C D E"),
                    random_code("CMP_1 CMP_2"),
                )
                for lead_id in rng.sample(LEAD_IDS, 110)
            ]
        ),
        "dim_leads": add_duplicates(
            [
                (
                    lead_id,
                    (
                        customer_id_by_lead[lead_id]
                        if rng.random() < 0.97
                        else choice(range(100))
                    ),
                    random_code(STATUSES),
                    days_ago(age_days),
                    skewed_choice("B1", ["B2", "B3", "b1", "", None]),
                    random_code(PRODUCTS),
                    choice(["U1", "U1", None]),
                )
                for lead_id in LEAD_IDS
                for age_days in range(11)
                if age_days != 5 and rng.random() < 0.95
            ]
        ),
        "dim_customers": [
            (
                customer_id,
                choice(
                    [f"{customer_id:011d}"] * 9
                    + [None, "", "00000000000", "123", "1.2-3", "0123"]
                ),
                choice([f"Customer {customer_id}", *EDGE_CASE_STRINGS]),
                random_code("SP RJ"),
                random_code("SME INDIVIDUAL"),
            )
            for customer_id in range(105)
        ],
        "raw_predictions": add_duplicates(
            [
                generate_prediction(age_days)
                for age_days in range(-1, 11)
                if age_days != 6
                for _ in range(260)
            ]
            + [(text,) for text in MALFORMED_DOCUMENTS]
        ),
        "lead_arguments": add_duplicates(
            [
                (
                    random_lead_id(),
                    random_code("PRICE COVER FLEET FAMILY"),
                    choice([None, math.nan, -1.0, 0.5, 0.5, 0.9, 3.0]),
                    choice([None, *map(days_ago, [0, 0, 0, 1, 7])]),
                )
                for _ in range(900)
            ]
        ),
        "lead_csv_lines": [
            (line_number, f"leads_{line_number % 3}.csv", line)
            for line_number, line in enumerate(
                [header, "", *(generate_csv_line() for _ in range(300))]
            )
        ],
        "lead_calls": add_duplicates(
            [generate_call(call_id) for call_id in range(1200)]
        ),
    }
