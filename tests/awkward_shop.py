"""Edge-case test data for a small retail dataset. All names, phone numbers and corrupt text are synthetic.

Values are sampled from short lists, so ties, boundary values and duplicates are common. The tables satisfy only the
source's constraints: required columns are non-null and keys are unique.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from cartload.retail import TABLES

TEXTS = [
    "",
    " ",
    "NULL",
    "it's, (odd); too",
    'say "hi"',
    "back\\slash\\n",
    "ends in \\",
    "''",
    "two\r\nlines\tand tab",
    "Zoë’s €5 ",
    "🚂 模型 e\u0301",
    "line\u2028break\x85",
    "insert into `payments`(`amount`) values",
]
RAW_VALUES = {
    "integer": [
        "007",
        " +7 ",
        "-0",
        "32768",
        "-32769",
        "2147483648",
        "9223372036854775808",
        "1" + "0" * 40,
    ]
    + ["-" + "9" * 25, "7.5", "1e3", "", "７", "7\n", "\t7", "- 7", "0" * 45 + "3"],
    "decimal": [
        "1.005",
        "-1.005",
        "-0.004",
        " 2 ",
        "99999999.994",
        "99999999.995",
        "-" + "9" * 50,
        ".5",
        "5.",
        "1e2",
    ]
    + ["", "NaN", "0." + "4" * 60, "1,50"],
    "date": [
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        " 2024-02-29 ",
        "2023-02-29",
        "0000-01-01",
        "0000-00-00",
    ]
    + ["2023", "2023-1-5", "2024-03-01 10:00:00", ""],
}
COUNTRIES = [
    "Norvia",
    "Norvia  ",
    "NORVIA",
    " Norvia",
    "Norvia\t",
    "Éire Nua",
    "éire nua",
    "Eire Nua",
    "",
    "  ",
]
STATUSES = [
    "Shipped",
    "Shipped",
    "shipped ",
    "CANCELLED",
    "Cancelled ",
    " cancelled",
    "On Hold",
    "In Process",
    "",
]
PRODUCT_CODES = [f"P-{number}" for number in range(24)] + ["É-1", "E-1", "Ｚ", "🚂", ""]
HOT_CUSTOMER = 20


def generate_edge_case_tables(seed=7):
    """Generate the tables and feeds as lists of dicts, with rows in arbitrary order."""
    rng = random.Random(seed)
    tables = {
        "offices": [
            _generate_row(rng, "offices", office_code=code, territory=territory)
            for code, territory in _OFFICES
        ],
        "productlines": [
            _generate_row(rng, "productlines", product_line=name)
            for name in ("Trams ", "Coupés", "Unused")
        ],
        "employees": _generate_employees(rng),
        "customers": _generate_customers(rng),
        "products": _generate_products(rng),
        "order_headers": [
            _generate_order(rng, number) for number in (-(2**62), *range(1, 260), 2**62)
        ],
        "orderdetails": _generate_order_lines(rng),
        "payments": _generate_payments(rng),
        "order_changes": _generate_order_changes(rng),
        "staged_rows": _generate_staged_rows(rng),
    }
    tables["dump_lines"], tables["expected_counts"] = _generate_dumps(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    changed_lines = tables["orderdetails"][-90:] + _generate_order_lines(rng)[-60:]
    tables["line_changes"] = _generate_change_log(
        rng, changed_lines, "product_code", "price_each"
    )
    tables["payment_changes"] = _generate_change_log(
        rng,
        tables["payments"][:40] + _generate_payments(rng)[:30],
        "check_number",
        "amount",
    )
    notes = (
        {"order_number": rng.randint(1, 300), "note_text": rng.choice([None, *TEXTS])}
        for _ in range(60)
    )
    tables["order_notes"] = [
        note | {"note_id": note_id} for note_id, note in enumerate(notes)
    ]
    return tables


_SPECS = {spec.name: spec for spec in TABLES}
_OFFICES = [("01", "NA"), ("1", "na "), ("B2 ", "Coast"), ("", "")]
_PHONES = ["n/a", "555.0999", "5550999", "12345６7"]
_STREETS = ["", " ", "9 Row", "9 ROW "]
_CUSTOMER_NUMBERS = [-40, 0, *range(5, 300, 5), 2**63 - 1]


def _random_money(rng, *choices):
    return Decimal(rng.choice(choices))


def _generate_row(rng, table_name, **overrides):
    """Generate a typed row from the overrides, filling other string and blob columns with edge-case text or nulls."""
    row = {}
    for column in _SPECS[table_name].columns:
        text = rng.choice(TEXTS if column.required else [None, *TEXTS])
        text = text and text[: column.max_length]
        row[column.name] = (
            text.encode() if column.kind == "blob" and text is not None else text
        )
    return row | overrides


def _generate_employees(rng):
    managers = {1: None, 2: None, 3: 999, 4: 4, 5: 6, 6: 5} | {
        7 + n: 7 + (n + 1) % 6 for n in range(6)
    }
    managers |= {13: 1} | {number: number - 1 for number in range(14, 50)}
    managers |= {
        number: rng.choice([*range(1, 14), *range(40, number)])
        for number in range(50, 80)
    }
    offices = {9: "gone", 30: "gone", 41: "2"}
    return [
        _generate_row(
            rng,
            "employees",
            employee_number=number,
            reports_to=manager,
            office_code=offices.get(number, rng.choice(["01", "1 ", "b2", " "])),
        )
        for number, manager in managers.items()
    ]


def _generate_customers(rng):
    names = [
        "Mill & Co",
        "mill & co  ",
        "Mil & Co",
        "Mlil & Co",
        "Mïll & Co.",
        "Mill and Co",
        "a",
        "🚂b",
        "ab",
        "",
        " ",
    ]
    return [
        _generate_row(
            rng,
            "customers",
            customer_number=number,
            customer_name=rng.choice(names),
            # Adjacent customers alternately share a phone or an address, chaining the first 20 into one component.
            phone=f"(555) 01-{index // 2:02d}" if index < 20 else rng.choice(_PHONES),
            address_line1=(
                f"{(index + 1) // 2} Quay"
                if index < 20
                else rng.choice([*_STREETS, f"{index}"])
            ),
            city="Oslo" if index < 20 else rng.choice(["Oslo", "OSLO ", ""]),
            country="Norvia" if index < 20 else rng.choice(COUNTRIES),
            sales_rep_employee_number=rng.choice([None, 999, *range(1, 80, 4)]),
            credit_limit=rng.choice(
                [None, Decimal(0), Decimal(100), Decimal(2000), Decimal("99999999.99")]
            ),
        )
        for index, number in enumerate(
            rng.sample(_CUSTOMER_NUMBERS, len(_CUSTOMER_NUMBERS))
        )
    ]


def _generate_products(rng):
    return [
        _generate_row(
            rng,
            "products",
            product_code=code,
            product_line=rng.choice(["Trams", "TRAMS  ", "COUPÉS", "Coupes", ""]),
            product_vendor=rng.choice(["Tinworks", "tinworks ", "Ölcast"]),
            quantity_in_stock=rng.choice([-32768, 0, 40, 32767]),
            buy_price=_random_money(rng, "0", "10", "12.34"),
            msrp=_random_money(rng, "0", "10", "30", "30"),
        )
        for code in PRODUCT_CODES
    ]


def _random_date(rng):
    recent_offset = rng.randint(-4, 100)
    historical_offset = rng.randint(0, 1000)
    return date(2024, 12, 31) - timedelta(
        rng.choice([recent_offset, recent_offset, historical_offset])
    )


def _random_customer_number(rng):
    return rng.choice(
        [
            HOT_CUSTOMER,
            rng.choice(_CUSTOMER_NUMBERS),
            rng.choice([*_CUSTOMER_NUMBERS[:9], 901, 902]),
        ]
    )


def _generate_order(rng, order_number):
    order_date = _random_date(rng)
    return _generate_row(
        rng,
        "order_headers",
        order_number=order_number,
        order_date=order_date,
        required_date=order_date + timedelta(rng.randint(-2, 6)),
        shipped_date=rng.choice(
            [None, *(order_date + timedelta(days) for days in (-3, 0, 1, 2, 5, 7, 40))]
        ),
        status=rng.choice(STATUSES),
        customer_number=_random_customer_number(rng),
    )


def _generate_order_lines(rng):
    rows = []
    for order_number in range(1, 290):
        codes = set(
            rng.sample([*PRODUCT_CODES, "unknown"], rng.choice([0, 1, 2, 3, 4]))
        )
        codes |= set(PRODUCT_CODES[:5]) if order_number % 14 == 0 else set()
        codes = {100: {*PRODUCT_CODES, "rare"}, 101: {"alone"}}.get(order_number, codes)
        rows += [
            {
                "order_number": order_number,
                "product_code": rng.choice([code, code.lower(), f"{code}  "]),
                "quantity_ordered": rng.choice([-2, 0, 1, 1, 2, 2, 3, 50]),
                "price_each": _random_money(rng, "0", "10", "10", "20", "12.34"),
                "order_line_number": rng.randint(1, 12),
            }
            for code in sorted(codes)
        ]
    rows[-300] |= {"quantity_ordered": 2**31 - 1, "price_each": Decimal("99999999.99")}
    return rows


def _generate_payments(rng):
    return [
        {
            "customer_number": rng.choice([_random_customer_number(rng)] * 9 + [903]),
            "check_number": rng.choice("aBé🚂Ｚ") + f"-{number}",
            "payment_date": _random_date(rng),
            "amount": _random_money(
                rng, "-60", "0", "10", "20", "20", "40", "500", "24.68"
            ),
        }
        for number in range(260)
    ]


def _generate_order_changes(rng):
    minute = timedelta(minutes=1)
    microsecond = timedelta(microseconds=1)
    rows = []
    for change_id in rng.sample(range(1000), 330):
        changed_at = datetime(2025, 1, 31, 22) + rng.choice([0, 7, 14, 37]) * timedelta(
            1
        )
        changed_at += (
            rng.randint(0, 9) * 30 * minute + rng.choice([0, 0, 0, 1]) * microsecond
        )
        delay = (
            rng.choice([0, 5, 24 * 60, 26 * 60, 14 * 24 * 60]) * minute
            + rng.choice([0, 0, 1]) * microsecond
        )
        change = {
            "change_id": change_id,
            "op": rng.choice("IIIUUUUDd"),
            "changed_at": changed_at,
        }
        order = _generate_order(
            rng, rng.choice([255, rng.randint(230, 300), rng.randint(230, 300)])
        )
        rows += [change | {"received_at": changed_at + delay} | order] * rng.choice(
            [1, 1, 1, 3]
        )
    return rows


def _generate_change_log(rng, rows, key_column, amount_column):
    """Generate a CDC log for the rows, with key case and padding variants, tied timestamps and duplicate events."""
    events = []
    for change_id in rng.sample(range(1000), 200):
        row = rng.choice(rows)
        timestamp = datetime(2025, 2, rng.randint(1, 3))
        change = {
            "change_id": change_id,
            "op": rng.choice("IUUDd"),
            "changed_at": timestamp,
            "received_at": timestamp,
        }
        key_variant = rng.choice([row[key_column], row[key_column].upper() + " "])
        updated_row = row | {
            key_column: key_variant,
            amount_column: _random_money(rng, "-5", "0", "7.25", "300"),
        }
        events += [change | updated_row] * rng.choice([1, 1, 2])
    return rng.sample(events, len(events))


def _random_raw_value(rng, column, fault_rate):
    if rng.random() < fault_rate:
        long_text = "🚂" * (column.max_length or 5000)
        return rng.choice(
            [
                None,
                None,
                *RAW_VALUES.get(column.kind, [long_text, long_text + " ", *TEXTS]),
            ]
        )
    if column.kind == "integer":
        return str(rng.choice([1, 2, 3, 5, 7, 20]))
    if column.kind in RAW_VALUES:
        return rng.choice(["12.50", "3"]) if column.kind == "decimal" else "2024-05-01"
    return rng.choice(["P-1", "p-1 ", "Q", "01", "Trams"])


def _generate_staged_rows(rng):
    rows = []
    for row_id in range(900):
        spec = rng.choice(
            [*TABLES, _SPECS["customers"], _SPECS["orderdetails"], _SPECS["payments"]]
        )
        fault_rate = rng.choice([0, 0.1, 0.8])
        columns = [column for column in spec.columns if rng.random() > fault_rate / 5]
        columns += rng.sample(spec.columns, rng.choice([0, 0, 2]))
        cells = [
            (
                rng.choice([c.name, c.name.upper()]),
                _random_raw_value(rng, c, fault_rate),
            )
            for c in columns
        ]
        cells += rng.choice([[], [], [("extra", "模")], [(None, "x"), None]])
        rng.shuffle(cells)
        table_name = rng.choice([spec.name] * 20 + [spec.name.upper(), "a/b=c", ""])
        rows.append(
            {
                "row_id": row_id,
                "table_name": table_name,
                "cells": cells if row_id % 70 else [],
            }
        )
    return rows


def _to_sql_literal(rng, value):
    if value is None:
        return "NULL"
    if value.isascii() and value.isdigit() and rng.random() < 0.7:
        return value
    escapes = {
        "\\": "\\\\",
        "'": rng.choice(["''", "\\'"]),
        "\n": "\\n",
        "\r": rng.choice(["\r", "\\r"]),
    }
    escapes |= rng.choice(
        [{}, {"\t": "\\t", '"': '\\"', "🚂": "\\🚂", "Q": "\\Q", "\u2028": "\\\u2028"}]
    )
    return "'" + "".join(escapes.get(character, character) for character in value) + "'"


def _generate_table_section(rng, spec):
    """Generate the CREATE TABLE and INSERT lines for one table in a dump."""
    table_name = rng.choice([spec.name] * 15 + ["visits", spec.name.title()])
    lines = []
    for _ in range(rng.choice([0, 1, 1, 1, 2])):
        lines.append(f"CREATE TABLE `{table_name}` (")
        for column in rng.sample(
            spec.columns, len(spec.columns) - rng.choice([0, 0, 1])
        ):
            declared_type = rng.choice([column.declared_type] * 15 + ["varchar(9)"])
            nullability = (
                "NOT" if column.required != (rng.random() < 0.05) else "DEFAULT"
            )
            lines.append(f"  `{column.name}` {declared_type} {nullability} NULL,")
        lines += rng.choice([[], ["  `tier` int DEFAULT NULL"]])
        lines += [
            f"  PRIMARY KEY (`{spec.key[0]}`)",
            ") DEFAULT CHARSET=latin1;",
            "  `outside` int NOT NULL,",
            "",
        ]
    for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
        columns = rng.sample(
            spec.columns, len(spec.columns) - rng.choice([0] * 7 + [1])
        )
        columns += rng.sample(spec.columns, rng.choice([0, 0, 1]))
        column_names = [f"`{column.name}`" for column in columns]
        insert_headers = [
            f"insert  into `{table_name}`({','.join(column_names)}) values ",
            f"INSERT INTO `{table_name}` ({', '.join(column_names)}) VALUES",
        ]
        lines.append(rng.choice(insert_headers))
        for _ in range(rng.choice([0, 6, 12, 12])):
            values = ",".join(
                _to_sql_literal(rng, _random_raw_value(rng, column, 0.06))
                for column in columns
            )
            malformed = ["(),", "(", f"({values})", f"({values},),", f"({values},1);"]
            malformed += [f"({values}, 1),", f"({values},'x),"]
            malformed += [
                f" ({values}),",
                f"({values}),({values});",
                "(null),",
                "(+1),",
                "(1.),",
                f"({values}),\t",
            ]
            lines.append(
                rng.choice(
                    [f"({values}),"] * 5 + [f"({values});", rng.choice(malformed)]
                )
            )
    return lines


def _generate_dumps(rng):
    rows, expected_counts = [], []
    for source_id, day in [
        (1, 1),
        (1, 8),
        (1, 15),
        (2, 1),
        (2, 2),
        (3, 5),
        (3, 6),
        (3, 7),
        (-4, 9),
        (5, 1),
        (5, 2),
    ]:
        dump_key = {"source_id": source_id, "dump_date": date(2024, 12, day)}
        lines = ["(1,'before any header'),", "-- a comment"]
        if (source_id, day) not in [(3, 6), (5, 2)]:
            lines += [
                line
                for spec in rng.sample(TABLES, rng.choice([7, 8]))
                for line in _generate_table_section(rng, spec)
            ]
        line_ending = rng.choice([b"", b"\r", b" \r "])
        for line_no, line in enumerate(lines, start=1):
            replacement = rng.choice(
                [b"Trams"] * 9
                + [b"\xe9a", b"\xe2\x80", b"\xed\xa0\x80", b"\xf0\x9f\x98\xc0"]
            )
            rows.append(
                dump_key
                | {
                    "line_no": line_no,
                    "line_bytes": line.encode().replace(b"Trams", replacement)
                    + line_ending,
                }
            )
        for name in rng.sample(
            [*_SPECS, "visits", "Payments", "order"], 9 if source_id != 2 else 0
        ):
            expected_counts.append(
                dump_key
                | {"table_name": name, "expected_rows": rng.choice([0, 5, 6, 10, 11])}
            )
    missing_dumps = [(-4, date(2025, 1, 1)), (77, date(2024, 12, 1))]
    expected_counts += [
        {"source_id": s, "dump_date": d, "table_name": "offices", "expected_rows": 0}
        for s, d in missing_dumps
    ]
    return rows, expected_counts
