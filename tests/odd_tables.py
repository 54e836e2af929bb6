"""Small synthetic input tables with edge-case values, ties and skewed keys for testing."""

import csv
import io
from datetime import datetime, timedelta
from random import Random

from ordermill.schema import CUSTOMER_ATTRIBUTES, ORDER_COLUMNS, PRODUCT_ATTRIBUTES

# Sampling is skewed: the first value of each column appears in more than a third of the rows.
_VALUES = {
    "status": [
        "Entregue",
        "Em trânsito",
        "Cancelado",
        "Cancelado ",
        "entregue",
        "Em tra\u0302nsito",
        "?",
        "",
        None,
    ],
    "quantity": [1, 2, 2, 3, 4, 1000, 0, -1, None],
    "unit_price": [
        10.0,
        10.5,
        19.99,
        0.125,
        1050.0,
        1e-7,
        1.25e7,
        0.0,
        -5.0,
        None,
        None,
    ],
    "payment_method": [
        "Pix",
        "Boleto",
        "Cartão de crédito",
        "CARTÃO DE CRÉDITO",
        " pix",
        "",
        None,
    ],
    "customer_id": [7, *range(20, 45), -3, 2**62 + 1, None],
    "customer_name": [
        "Ana Lima",
        " Ana Lima ",
        "\tRui",
        "Zé\u00a0",
        'Bo "B", Jr.',
        "#1",
        "😀",
        "Ａ",
        "  ",
        "",
        None,
    ],
    "customer_email": [
        "ana@x.example",
        "ANA@X.example ",
        "a@b@c.example",
        "r@@y.example",
        "joão+z@x.example",
    ]
    + [
        "@x.example",
        "ana at x.example",
        "no@dot",
        "",
        None,
        *[f"user{i}@x.example" for i in range(9)],
    ],
    "customer_city": ["Santos", "São José", "A|B", "A", "", None],
    "customer_state": ["SP", "RJ", "sp", "XX", "B|SP", "", None],
    "product_id": [3, *range(10, 16), 2**40, None],
    "product_name": ["Vaso", 'Tela 24", fosca', "back\\slash\\", "", None],
    "category": ["Casa", "Áudio", "Livros", "", None],
    "supplier": ["Oleiro", "Som, Luz & Cia", "", None],
    "review": [
        "Bom",
        "two\nlines",
        "two\r\nlines",
        'say "hi" \\"',
        "null",
        " ",
        "x" * 5000,
        "",
        None,
    ],
}
# Covers a year boundary, a leap day, and a daylight saving time gap in the test time zone.
_BASE_TIMESTAMPS = [
    datetime(2023, 1, 5),
    datetime(2023, 12, 31, 23, 50),
    datetime(2024, 1, 30),
    datetime(2024, 2, 29),
]
_BASE_TIMESTAMPS += [datetime(2024, 3, 10, 2, 10), datetime(2024, 6, 1, 6)]
_TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0.000001, 600, 600.5, 1800, 3601, 86400, 30 * 86400)
]
_LEAD_TIMES = [
    timedelta(hours=hours) for hours in (48, 48, 5.5, 168, 168.01, 400, 0, -30)
]

_MALFORMED_FIELDS = [
    "2025-02-30 10:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01",
    '"1,5"',
    "2147483648",
    "1.50",
    " 1",
    "+1",
]
_EDGE_CASE_FIELDS = [
    "12.0",
    "-0",
    "1e3",
    ".5",
    '""',
    '"7"',
    "2025-03-01T10:00:00.25Z",
    "9223372036854775808",
    "NaN",
    'a"b',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables, guaranteeing only their documented constraints."""
    rng = Random(seed)
    order_ids = [1, 2, 3, 5, 63, 64, 65, 200, -70, -1, 2**53 + 1, *range(1000, 1090)]
    raw_orders = [
        _generate_order(rng, _sample_skewed_value(rng, [4, None, *order_ids]))
        for _ in range(300)
    ]
    silver_orders = [
        _generate_order(rng, order_id, "order_date", "quantity", "customer_email")
        for order_id in range(5000, 5400)
    ]
    return {
        "raw_orders": raw_orders + rng.sample(raw_orders, 30),
        "silver_orders": silver_orders,
        "order_updates": _generate_updates(rng, silver_orders),
        "order_csv_lines": _generate_csv_lines(rng),
        "source_orders": [
            _generate_source_order(rng, order_id)
            for order_id in rng.sample(range(900), 200)
        ],
        "customer_accounts": [
            {
                **_sample_column_values(rng, CUSTOMER_ATTRIBUTES),
                "customer_id": customer_id,
            }
            for customer_id in (7, -3, *range(25, 60))
        ],
        "product_catalog": [
            {
                **_sample_column_values(rng, [*PRODUCT_ATTRIBUTES, "unit_price"]),
                "product_name": "Vaso",
                "product_id": product_id,
            }
            | {"weight": weight}
            for product_id, weight in zip(
                (3, 10, 11, 12, 13, 2**40), (5.0, 0.0, None, 0.25, -1.0, 2.0)
            )
        ],
    }


def _sample_skewed_value(rng: Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _sample_column_values(rng: Random, columns) -> dict:
    return {name: _sample_skewed_value(rng, _VALUES[name]) for name in columns}


def _generate_timestamp(rng: Random) -> datetime:
    return _sample_skewed_value(rng, _BASE_TIMESTAMPS) + rng.choice(_TIME_OFFSETS)


def _generate_order(rng: Random, order_id: int | None, *non_null_columns: str) -> dict:
    while True:
        order_date = _generate_timestamp(rng)
        row = {
            "order_id": order_id,
            "order_date": order_date if rng.random() < 0.95 else None,
            "shipping_date": (
                order_date + rng.choice(_LEAD_TIMES) if rng.random() < 0.7 else None
            ),
            **_sample_column_values(rng, _VALUES),
        }
        if all(row[name] is not None for name in non_null_columns):
            return row


def _generate_updates(rng: Random, existing_orders: list[dict]) -> list[dict]:
    order_ids = [5001, None, 2**45, -9, *range(5380, 5420)]
    after_images = [
        _generate_order(rng, _sample_skewed_value(rng, order_ids)) for _ in range(200)
    ] + rng.sample(existing_orders, 20)
    updates = []
    for update_id, after_image in enumerate(after_images):
        changed_at = _generate_timestamp(rng)
        received_at = changed_at + rng.choice(_TIME_OFFSETS)
        updates.append(
            {
                "update_id": update_id,
                "changed_at": changed_at,
                "received_at": received_at,
                **after_image,
            }
        )
    return updates + rng.sample(updates, 20) + updates[:1] * 100


def _generate_source_order(rng: Random, order_id: int) -> dict:
    epoch = int((_generate_timestamp(rng) - datetime(1970, 1, 1)).total_seconds())
    return {
        **_sample_column_values(
            rng,
            [
                "customer_id",
                "product_id",
                "quantity",
                "payment_method",
                "status",
                "review",
            ],
        ),
        "order_id": order_id,
        "order_epoch": rng.choice([epoch] * 18 + [-86400, None]),
        "shipping_days": rng.choice([1, 3, 0, -2, None]),
    }


def _generate_csv_lines(rng: Random) -> list[dict]:
    def generate_record(columns, quoting=csv.QUOTE_MINIMAL) -> str:
        row = _generate_order(rng, rng.randrange(100))
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(
            [row.get(name, "extra") for name in columns]
        )
        return " ".join(buffer.getvalue().splitlines())

    typed_columns = ["order_id", "quantity", "unit_price", "order_date"]
    reordered_columns = ["review", "unknown", *reversed(ORDER_COLUMNS[:8]), "status"]
    header = ",".join(ORDER_COLUMNS)
    files = {
        "plain.csv": [
            header,
            *[generate_record(ORDER_COLUMNS) for _ in range(120)],
            "",
            header,
            '1,"cut off',
            "1,2",
        ],
        "all quoted+100%.csv": [
            ",".join(reordered_columns),
            *[generate_record(reordered_columns, csv.QUOTE_ALL) for _ in range(20)],
        ],
        "_forms=é.csv": [",".join(typed_columns)]
        + [
            "," * position + field + "," * (3 - position)
            for field in _MALFORMED_FIELDS + _EDGE_CASE_FIELDS
            for position in range(4)
        ],
        "one_column.csv": ["review", "", '"a,b"', "a,b", '"a"b'],
        "header_only.csv": [header],
        "broken_header.csv": ['order_id,"status', "1,Pix"],
    }
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for first_line_no, (file_name, lines) in enumerate(files.items(), start=1)
        for line_no, line in enumerate(lines, start=first_line_no)
    ]
