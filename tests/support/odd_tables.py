"""Small synthetic versions of all twelve tables, made up mostly of edge-case values."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from rollbook.plans.apprentices.layout import (
    RAW_SCHEMA,
    EXTRACT_HEADERS,
    RECORD_COLUMNS,
    SNAPSHOT_SPECS,
)
from rollbook.plans.sales.tables import SCHEMAS
from rollbook.sources.files import FILE_SCHEMA
from tests.support.builders import (
    build_csv_bytes,
    build_inline_string_rows,
    build_workbook,
    write_parquet,
)

ALL_SCHEMAS = {
    "apprentice_extracts": RAW_SCHEMA,
    "stored_files": FILE_SCHEMA,
    **SCHEMAS,
}

MISSING_VALUES = [None, "", " NA\t"]
NUMERIC_STRINGS = [
    "1",
    "1",
    "1",
    "0",
    " 2",
    "-2.7",
    "1e3",
    ".5",
    "2147483647",
    "-2147483648",
    "1,234",
    "NaN",
    "\u0663",
    "1\n",
]
VALUES_BY_COLUMN = {
    "apprentice_number": ["PENDING"] * 12
    + ["007", "7"]
    + [f"A{number}" for number in range(40)],
    "program_number": ["P1"] * 6 + ["p1", "P2", "P3", "P\U0001f600", "P\uff21"],
    "occupation": ["Electrician"] * 8
    + [
        "electrician",
        "Electrician\xa0",
        "Caf\xe9 cook",
        "Cafe\u0301  cook",
        "CAF\xc9 COOK",
        "\xa0",
        "\n",
        "All",
    ]
    + ['Fitter, "heavy"\r\nplant', "back\\slash\\", "#1 hand", "ends\r", "x" * 5000],
    "industry": ["Construction", "Care, Clinics"],
    "naics_code": ["238210", "2382", "02", "2", "2382101", "23x", "23\n"],
    "exit_date": [
        "6/15/2021",
        "2019-01-31T08",
        "1/1/1900",
        "12/31/9999",
        "2/30/2020",
        "6/15/21",
        "open",
        None,
        None,
    ],
    "start_date": [
        "10 01 2019 00:00:00",
        "1  5 2018 7:3:9",
        "2020-02-29",
        "1 1 2020 24:00:00",
        "10 01 2019",
        "3/4/2019 0:00",
    ],
    "state": ["MA", "MA", " MA", "ma", "TX", "All", "\xe9"],
    "region": ["1", "1 ", "2", "7", "8", "01", "Region 1 - Boston"],
    "sex": ["F", "M"],
    "race": ["R1", "R2"],
    "age": ["16-24", "55+", "0123456789", "Not stated"],
    "apprentice_status_code": ["RE", "RE", "RE", "RE", "CO", "CA", "co", "SU"],
    "new_apprentice": NUMERIC_STRINGS,
    "fiscal_year": [
        "9/30/2017",
        "9/30/2019",
        "9/30/2020",
        "03/31/2020 0:00",
        "2021-09-30",
        "1/1/0999",
        "1/1/0000",
        "TBD",
    ],
    "total_apprentice_number": NUMERIC_STRINGS,
}
SNAPSHOT_DATES = [
    "2020-09-30",
    "2020/9/30",
    "2021.09.30",
    "20190930",
    "2019-02-30",
    "9/30/2020",
    "2020-09-30 ",
    "",
]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> Path:
    """Write all twelve tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in ALL_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return folder


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "apprentice_extracts": _generate_delivered_rows(rng),
        "stored_files": _generate_file_rows(rng),
        **_generate_sales_tables(rng),
    }


def _generate_record(rng: random.Random) -> dict:
    return {
        name: rng.choice(
            MISSING_VALUES if rng.random() < 0.1 else VALUES_BY_COLUMN[name]
        )
        for name in RECORD_COLUMNS
    }


def _generate_delivered_rows(rng: random.Random) -> list[dict]:
    # The timestamps straddle three boundaries: midnight on a Monday, the one-year lateness threshold and the replay cutoff.
    timestamps = [
        datetime(2021, 9, 30, 23, 59),
        datetime(2021, 10, 1),
        datetime(2022, 1, 1),
        datetime(2022, 1, 2, 23, 59),
    ]
    deliveries = [
        (name, timestamp) for name in ("a.csv", "A.csv") for timestamp in timestamps[:2]
    ]
    deliveries += [
        ("b 100%.csv", timestamp) for timestamp in [*timestamps, datetime(2022, 1, 3)]
    ] + [("c.csv", timestamps[2])]
    rows = [
        {
            **_generate_record(rng),
            **dict(zip(("source_file", "delivered_at"), rng.choice(deliveries))),
        }
        for _ in range(500)
    ]
    redelivered_rows = [
        {**row, "source_file": "c.csv", "delivered_at": timestamps[2]}
        for row in rows[:20]
    ]
    return (
        rows
        + rows[10:30]
        + redelivered_rows
        + [{"source_file": "blank.csv", "delivered_at": timestamps[0]}] * 2
    )


def _generate_file_rows(rng: random.Random) -> list[dict]:
    def generate_extract(headers: list[str], count: int) -> list[list]:
        records = (
            dict(zip(EXTRACT_HEADERS, _generate_record(rng).values()))
            for _ in range(count)
        )
        return [
            headers,
            *(
                [values.get(header.strip(), "T") for header in headers]
                for values in records
            ),
        ]

    def generate_snapshot_rows(count: int) -> list[list]:
        date_columns = [
            spec.name for spec in SNAPSHOT_SPECS if spec.data_type == "date"
        ]
        records = (
            {
                **_generate_record(rng),
                **{name: rng.choice(SNAPSHOT_DATES) for name in date_columns},
            }
            for _ in range(count)
        )
        return [[*values.values(), " FY.csv"] for values in records]

    standard_headers = list(EXTRACT_HEADERS)
    snapshot_headers = [spec.source for spec in SNAPSHOT_SPECS]
    drifted_headers = [
        "",
        "RACE",
        " Sex\t",
        "Region",
        "Region",
        "Fiscal Year",
        "Fiscal.Year",
        "SalesOrderID",
        "2nd",
        "",
    ]
    ragged_rows = [
        record[: 3 + index] + ["x"] * (index % 3) * 9
        for index, record in enumerate(generate_extract(standard_headers, 9)[1:])
    ]
    tsv_text = "\r\n".join(
        [
            "Region\tFiscal Year\t Sex \tRace\tRace",
            "1\t9/30/2020\tF\tR1\tR2\tmore",
            "",
            '"2\nb"',
            " \tNA",
        ]
    )
    shared_rows = generate_snapshot_rows(60)
    old_prefix, new_prefix = (
        f"processed_apprentice_data/union_apprentice_data_{timestamp}"
        for timestamp in ("20240304_173005", "20250602_081500")
    )
    files = {
        "raw_excel_data/plain.csv": build_csv_bytes(
            generate_extract(standard_headers, 30), "\n"
        ),
        "raw_excel_data/sub/plain.csv": build_csv_bytes(
            generate_extract(standard_headers[::-1], 30)
        ).removesuffix(b"\r\n"),
        "raw_excel_data/_FY 20+21 100%25.CSV": b"\xef\xbb\xbf\n\r\n"
        + build_csv_bytes(generate_extract(drifted_headers, 9), quoting=1)
        + b"\n",
        "raw_excel_data/ragged.csv": build_csv_bytes(
            [standard_headers, *ragged_rows, [""], [" "]]
        ),
        "raw_excel_data/types.csv": b"b,n,z,d,t,e\nT,-1e3,01,2020-02-29,2020-01-01,NA\n"
        b"false, .5,1,,2020-01-01T23:59:59\n",
        "raw_excel_data/header only.csv": build_csv_bytes([standard_headers]),
        "raw_excel_data/nothing.csv": b"",
        "raw_excel_data/blank lines.csv": b"\xef\xbb\xbf\r\n\n",
        "raw_excel_data/latin.csv": build_csv_bytes(
            generate_extract(standard_headers, 5)
        )
        + b"Caf\xe9\n",
        "raw_excel_data/plain.csv.bak": build_csv_bytes(
            generate_extract(standard_headers, 2)
        ),
        "raw_excel_data/tabs.tsv": tsv_text.encode("utf-16"),
        "raw_excel_data/sub/big end.tsv": b"\xfe\xff" + tsv_text.encode("utf-16-be"),
        "raw_excel_data/cut.tsv": tsv_text.encode("utf-16")[:-1],
        "raw_excel_data/unmarked.tsv": tsv_text.encode("utf-16-le"),
        "workbooks/plain.xlsx": build_workbook(
            build_inline_string_rows(
                [
                    [],
                    *generate_extract(standard_headers, 25),
                    [],
                    *generate_extract(standard_headers, 3)[1:],
                    ["NA"],
                ]
            )
        ),
        "workbooks/plain.xls": b"\xd0\xcf\x11\xe0",
        "workbooks/_v1.2 drift+.xlsx": build_workbook(
            build_inline_string_rows(generate_extract(drifted_headers, 6))
        ),
        "workbooks/header only.xlsx": build_workbook(
            build_inline_string_rows([standard_headers])
        ),
        "workbooks/blank.xlsx": build_workbook(build_inline_string_rows([[" ", None]])),
        "workbooks/broken.xlsx": build_workbook(
            build_inline_string_rows(generate_extract(standard_headers, 4)) + "<row><c>"
        ),
        "workbooks/~$lock.xlsx": b"\x05clerk",
        "workbooks/UPPER.XLSX": build_workbook(
            build_inline_string_rows(generate_extract(standard_headers, 2))
        ),
        "workbooks/old/nested.xlsx": build_workbook(
            build_inline_string_rows(generate_extract(standard_headers, 2))
        ),
        f"{old_prefix}/a.csv": build_csv_bytes(
            [
                snapshot_headers,
                *shared_rows,
                *shared_rows[:5],
                *generate_snapshot_rows(5),
            ]
        ),
        f"{new_prefix}/a.csv": build_csv_bytes(
            [snapshot_headers, *shared_rows[:30], *generate_snapshot_rows(200)]
        ),
        f"{new_prefix}/_b.csv": build_csv_bytes(
            [record[::-1] for record in [snapshot_headers, *shared_rows[30:]]]
        ),
        f"{new_prefix}/ignored.CSV": b"\xff",
        f"{new_prefix}/below/ignored.csv": b"\xff",
        "processed_apprentice_data/union_apprentice_data_20200101_000000/bad.csv": b"\xff",
        "processed_apprentice_data/union_apprentice_data_20990230_000000/no such day.csv": b"a\n1\n",
        "notes": b"none",
    }
    timestamps = [datetime(2020, 12, 31, 23, 59), datetime(2021, 1, 1)]
    return [
        {"object_key": key, "modified_at": timestamps[index % 2], "file_bytes": content}
        for index, (key, content) in enumerate(files.items())
    ]


def _generate_sales_tables(rng: random.Random) -> dict[str, list[dict]]:
    id_offset = 2**33

    def generate_rows(key_column: str, ids, **choices: list) -> list[dict]:
        return [
            {
                key_column: id_,
                **{
                    name: rng.choice([*values, None])
                    for name, values in choices.items()
                },
            }
            for id_ in ids
        ]

    dates = [
        datetime(2019, 12, 31, 23, 59) + timedelta(days=offset, minutes=offset)
        for offset in (0, 1, 2, 40, 800, 1200)
    ]
    modified_timestamps = [datetime(2023, 12, 31, 23, 59, 59)] * 4 + [
        datetime(2022, 5, 5),
        datetime(2024, 1, 1),
        datetime(2024, 6, 1),
    ]
    amounts = [
        Decimal(amount)
        for amount in ("0", "10", "10", "-10", "19.9999", "123456789012.5")
    ]
    names = ["Ann", "Ann", " Bo ", "", "NA", "\u674e"]
    order_indexes = [0] * 60 + list(range(160))
    order_lines = generate_rows(
        "sales_order_detail_id",
        range(id_offset, id_offset + 600),
        product_id=[1] * 12 + list(range(32)),
        order_qty=[1, 1, 2, 0, -1],
        unit_price=amounts,
        unit_price_discount=amounts[:1],
        line_total=amounts,
        modified_at=modified_timestamps,
    )
    return {
        "order_lines": [
            {**line, "sales_order_id": id_offset + rng.choice(order_indexes)}
            for line in order_lines
        ],
        "order_headers": generate_rows(
            "sales_order_id",
            range(id_offset, id_offset + 150),
            order_date=dates,
            due_date=dates,
            ship_date=dates,
            status_code=list(range(8)),
            sales_person_id=list(range(14)),
            modified_at=modified_timestamps,
        ),
        "products": generate_rows(
            "product_id",
            range(1, 31),
            product_name=names,
            standard_cost=amounts,
            list_price=amounts,
            days_to_manufacture=[0, 3],
            line_code=["R ", "M", " T", "s", ""],
            class_code=["H  ", "L", "M\t"],
            style_code=["W ", "U", "X"],
            product_subcategory_id=[1, 1, 1, 1, 2, 2, 2, 3, 4, 5],
        ),
        "product_subcategories": [
            {
                "product_subcategory_id": id_,
                "product_category_id": category_id,
                "subcategory_name": name,
            }
            for id_, category_id, name in [
                (1, 1, "Frames"),
                (2, 2, "Frames"),
                (3, 9, "Lost"),
                (4, None, None),
            ]
        ],
        "product_categories": [
            {"product_category_id": 1, "category_name": "Parts"},
            {"product_category_id": 2},
        ],
        "sales_people": generate_rows(
            "business_entity_id", range(12), territory_id=list(range(6))
        ),
        "employees": generate_rows("business_entity_id", range(2, 14)),
        "persons": generate_rows(
            "business_entity_id", [*range(9), 12], first_name=names, last_name=names
        ),
        "sales_territories": generate_rows(
            "territory_id",
            range(5),
            territory_name=names,
            territory_group=["North", "South"],
            country_region_code=["NA", "NA", "US", "us"],
        ),
        "country_regions": [
            {"country_region_code": "NA", "country_region_name": "Namibia"},
            {"country_region_code": "US"},
        ],
    }
