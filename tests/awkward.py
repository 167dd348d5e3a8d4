"""Small random tables sampled from a few edge-case values, so nulls, ties and duplicates co-occur.

All data, including the malformed text, is synthetic.
"""

import random
from datetime import datetime

from pyspark.sql.types import LongType, TimestampNTZType

from repairlens.schemas import DELIVERED_FEEDS, EXTRACT_SCHEMAS

SERIALS = [
    None,
    "",
    ".0",
    "1001",
    "1001.0",
    "1002",
    "1002 ",
    "01002",
    "1020",
    "kx7",
    "KX7",
    "NA",
]
RMA_NUMBERS = [None, 7, 7, 3_000_000_001, 2**63 - 1]
WORKORDERS = [
    *["RMA{rma}-{serial}"] * 8,
    "XRMA00{rma}-{serial}-2",
    "RMA{rma}T1-{serial}",
    "RMA{rma}RMA-{serial}",
    "RMAx-RMA{rma}-{serial}",
    "RMA{rma}\n-{serial}",
    "RMA{rma}\r-{serial}",
    "note\nRMA{rma}-{serial}\nrescan",
    "RMA{rma}-{serial} ",
    "RMA{rma}0-1020",
    'RMA７-{serial}, "urgent" \\',
    "RMA{rma}",
    "RMA",
    "rma{rma}-{serial}",
    "",
]
OPERATIONS = [
    None,
    "",
    "RMA01",
    "RMA08",
    "RMA08",
    "RMA09",
    "RMA11",
    "RMA30",
    "rma08",
    " RMA01 ",
]
STEP_STATUSES = [
    None,
    "",
    "PASS",
    "CHECKIN",
    "checkin",
    "Shipped",
    "SHIPPED ",
    "SCRAPPED",
    "null",
]
REPAIR_STATUSES = [
    None,
    "",
    "Debug",
    "Debug",
    "Repair Close",
    "Repair Close",
    "repair close",
]
LOGISTICS_STATUSES = [None, "Created", "Receipt", "Receipt", "Shipped", "SHIPPED"]
TIMES_OF_DAY = [
    *[None, "", "8:05:00", "15:17:00", "23:59:59", "25:10:00"],
    *["08:30", "1:60:00", "0:00:01\n"],
]
NOTES = [None, "", " ", "NA", 'say "hi", then\r\nleave\\', "😀", "\uffff", "7.10"]
NUMBERS = [
    *["1", "2", "2.0", "3.5", "-1", "4", "5", "2.5"] * 4,
    *["999999999999.999999", "-40", "1e3"],
]
TIMES = [
    None,
    datetime(1999, 12, 31),
    datetime(2023, 2, 1),
    # This time falls in the daylight saving gap in America/New_York.
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 6, 30, 23, 59, 59, 999999),
    datetime(2023, 8, 3, 9),
    datetime(2023, 8, 10, 15, 17),
    datetime(2023, 8, 17),
    datetime(2023, 8, 17, 15, 16, 59, 999999),
    datetime(2023, 8, 17, 15, 17),
    datetime(2023, 8, 21, 15, 17),
    datetime(2023, 8, 24, 23, 59, 59),
    datetime(2031, 1, 1),
]

INTEGER_TEXTS = ["1", "2", "0002", "3.00", "+1", "-4"] * 6 + [
    "",
    "NA",
    "1.5",
    " 1",
    "1.",
    "9" * 19,
]
TIMESTAMP_TEXTS = [
    *[
        "2023-03-12 02:30:00",
        "2023-08-25T01:02:03.5",
        "08/25/2023 07:05",
        "2023-08-25",
        "None",
    ]
    * 5,
    "2023-02-30",
    "13/01/2023 00:00",
    "2023-08-25 24:00:00",
    "2023-08-25 10:00",
    "2023-08-25 10:00:00.1234567",
]


def _generate_steps(rng: random.Random, count: int) -> list[tuple]:
    def generate_step() -> tuple:
        serial = rng.choice(SERIALS)
        workorder = rng.choice(WORKORDERS).format(
            rma=rng.choice(RMA_NUMBERS), serial=(serial or "").partition(".")[0]
        )
        return (
            rng.randrange(count),
            serial,
            workorder if rng.random() < 0.95 else None,
            rng.choice([0, 1, 2, 3, 5, 8, 9, 2**40]),
            rng.randrange(1, 4),
            rng.choice(OPERATIONS),
            rng.choice(STEP_STATUSES),
            rng.choice(TIMES),
            rng.choice(TIMES),
        )

    return [generate_step() for _ in range(count)]


def _generate_entry(rng: random.Random) -> tuple:
    name = rng.choice([None, "symptom", "cause", "CAUSE", "volts", "volts", "amps"])
    value = rng.choice(NUMBERS if name in ("volts", "amps") else NOTES)
    step_key = rng.choice(SERIALS), rng.choice([0, 1, 2, 3, 4]), rng.randrange(1, 4)
    return (
        rng.randrange(150),
        *step_key,
        rng.randrange(5),
        name,
        value,
        rng.choice(TIMES),
    )


def _format_csv_record(rng: random.Random, fields: list[str]) -> str:
    def format_field(field: str) -> str:
        needs_quotes = any(char in field for char in ',"\r\n') or rng.random() < 0.1
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    return ",".join(map(format_field, fields))


def _generate_deliveries(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    values_by_type = {LongType(): INTEGER_TEXTS, TimestampNTZType(): TIMESTAMP_TEXTS}
    strings = [text or "" for text in SERIALS + NOTES]
    files = []
    lines = [(0, 404, "a record of no known file")]
    for file_id in range(24):
        feed = DELIVERED_FEEDS[file_id % 3]
        types = {field.name: field.dataType for field in EXTRACT_SCHEMAS[feed]}
        columns = [
            *types,
            *rng.sample(["remark", "remark", "", "a,b", *types], rng.randrange(3)),
        ]
        rng.shuffle(columns)
        header = _format_csv_record(rng, columns)
        invalid_headers = {19: None, 20: header + ',"', 21: header.upper(), 22: ""}
        landed_at = datetime(2023, 8, rng.randrange(25, 28))
        declared_feed = "other" if file_id == 23 else feed
        files.append(
            (file_id, declared_feed, landed_at, invalid_headers.get(file_id, header))
        )
        for _ in range(0 if file_id == 18 else 20):
            line = _format_csv_record(
                rng,
                [
                    rng.choice(values_by_type.get(types.get(c), strings))
                    for c in columns
                ],
            )
            malformed = [
                line + ",",
                line + '"',
                '"' + line,
                line + "\n",
                'x"y' + line,
                header,
                "",
            ]
            lines.append(
                (
                    len(lines),
                    file_id,
                    rng.choice(malformed) if rng.random() < 0.2 else line,
                )
            )
    return files, lines


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all ten input tables, keyed by table name."""
    rng = random.Random(seed)

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    sites = ["FBN"] * 4 + ["FPT", "fbn", None]
    origins = ["RMA", "RMA", "NONRMA", "NonRMA", None]
    portal_serials = SERIALS + ["2001", "2002", "2003", "2004", "2005"]
    files, lines = _generate_deliveries(rng)
    return {
        "process_steps": with_duplicates(_generate_steps(rng, 240)),
        "current_operations": with_duplicates(_generate_steps(rng, 60)),
        "operations_mapping": [
            *[
                ("RMA01", "Receiving"),
                ("RMA01", "Receiving"),
                ("RMA08", "Debug"),
                ("RMA08", None),
            ],
            *[
                ("RMA09", ""),
                ("RMA11", 'Swap, "hot"'),
                ("RMA30", None),
                (None, "Unlisted"),
            ],
        ],
        "parameter_entries": with_duplicates(
            [_generate_entry(rng) for _ in range(240)]
        ),
        "rma_dim": [
            (
                n,
                rng.choice(RMA_NUMBERS),
                rng.choice(sites),
                rng.randrange(19),
                rng.choice(origins),
            )
            for n in range(60)
        ],
        "serialship": with_duplicates(list(enumerate(portal_serials))),
        "rma_operations": with_duplicates(
            [
                (
                    n,
                    rng.choice(LOGISTICS_STATUSES),
                    rng.choice(TIMES),
                    rng.randrange(64),
                )
                for n in range(150)
            ]
        ),
        "repair_status": with_duplicates(
            [
                (
                    n,
                    rng.choice(REPAIR_STATUSES),
                    rng.choice(TIMES),
                    rng.choice(TIMES_OF_DAY),
                    rng.choice([0, rng.randrange(64), rng.randrange(64)]),
                )
                for n in range(300)
            ]
        ),
        "landed_files": files,
        "landed_lines": lines,
    }
