"""A small retail dataset of mostly edge cases. All people, addresses and malformed files are synthetic test data.

Values are sampled from small pools to produce duplicate keys, ties and skew: each ID pool has one hot key that
accounts for about a third of the rows.
"""

from datetime import datetime
from math import inf, nan
from random import Random

from tillhouse.schema import FEEDS, PRICE, TEXT, VALUE_DIMENSIONS


def _make_skewed_ids(prefix, count):
    return (
        [f"{prefix}0"] * (count // 2)
        + [f"{prefix}{i}" for i in range(count)]
        + [None, "nan", ""]
    )


def _parse_timestamps(*texts):
    return [datetime.fromisoformat(text) for text in texts]


CUSTOMERS = _make_skewed_ids("1", 16) + ["011", "11.0", "12.00", "0012", " 13"]
ORDERS = _make_skewed_ids("SO", 60)
PRODUCTS = _make_skewed_ids("P", 7)
SHELVES = _make_skewed_ids("S", 5)
# The last two sort differently by code point and in UTF-16.
NAMES = [
    None,
    "nan",
    "Ann Oak",
    "ann  oak ",
    "Anne Oak",
    "Zo\u00eb",
    "Zoe\u0308",
    "\uff5e",
    "\U0001f600",
]
EMAILS = [None, "nan", "none@example.com", "ann@example.com", " ANN@example.com"]
PHONES = [None, "nan", "0000000000", "0999-1", "(0999) 1"]
PRICES = [
    None,
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    0.125,
    -0.375,
    1.5,
    19.99,
    19.99,
    -5.25,
    2500.01,
]
QUANTITIES = [None, -2, 0, 1, 1, 2, 3, 40]
LOCATIONS = [None, "nan", "L1", "l1", "L1 ", "L2"]
CATEGORIES = [None, "nan", "Lamps", "lamps", "unknown"]
STORED_DIM_VALUES = ["nan", "Pending", "Card"]
DIM_VALUES = [*STORED_DIM_VALUES, None, "pending", "Card ", "New", ""]
STATUSES = [
    None,
    "nan",
    " NaN",
    " ",
    "Delivered",
    "Pending",
    "Cancelled",
    " cancelled ",
    "RETURNED",
    "Refunded",
]
DATE_STRINGS = [
    None,
    "nan",
    "6/3/2024",
    "06/03/2024",
    " 5/20/2024 ",
    "9/3/2023",
    "02/29/2024",
]
INVALID_DATE_STRINGS = [
    "",
    "TBD",
    "02/30/2024",
    "2024-06-03",
    "06/03/24",
    "6/3/2024 10:00",
    "1/1/0000",
    "6/3/2024\n",
]
LOAD_TIMES = _parse_timestamps(
    "2024-06-01 06:00",
    "2024-06-01 18:00:07",
    "2024-06-04 06:00",
    "2024-06-15",
    "2024-06-17 23:59:59",
)
START_TIMES = _parse_timestamps(
    "2023-01-01",
    "2023-09-03",
    "2024-01-01",
    "2024-01-01 00:00:01",
    "2024-05-04",
    "2024-05-20 12:30",
)
EVENT_TIMES = [
    None,
    *START_TIMES[1:],
    *_parse_timestamps(
        "2024-02-29", "2024-05-03 23:59", "2024-05-31 23:59", "2024-06-01"
    ),
]

_RAW_TEXTS = [
    "",
    "NA",
    "nan",
    "007",
    "1.50",
    " x ",
    "a|b",
    '"hi", ok',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "#",
]
_RAW_PRICES = [
    "",
    "null",
    "1.5",
    " -2.25 ",
    "+3",
    "007",
    "19.99",
    "0",
    "12,50",
    "$1",
    "1e3",
    "1.",
    "Infinity",
]
_RAW_QUANTITIES = [
    "",
    "1",
    "2",
    "3.0",
    " -4 ",
    "+5",
    "0",
    "3.5",
    "many",
    "9223372036854775808",
]


def generate_edge_case_tables(seed=1):
    """Return generated rows for every input table, keyed by table name."""
    rng = Random(seed)

    def generate_rows(count, *column_pools):
        sampled_rows = [
            tuple(rng.choice(pool) for pool in column_pools) for _ in range(count)
        ]
        return sampled_rows + rng.sample(sampled_rows, count // 10)

    def make_dimension_ids(name):
        return [
            None,
            "unknown",
            "order_status_Card",
            *[f"{name}_{value}" for value in STORED_DIM_VALUES],
        ]

    dates = DATE_STRINGS * 3 + INVALID_DATE_STRINGS
    texts = [None, "nan", "a", "b"]
    fact_ids = ["1", "9", "10", "0041", "x99", "-77", "99.0"]
    payment_ids, shipping_ids, status_ids = map(
        make_dimension_ids, ("payment_method", "shipping_method", "shipping_status")
    )
    stored_order_pools = [
        ORDERS[:-25] + [None],
        CUSTOMERS,
        PRICES,
        EVENT_TIMES,
        EVENT_TIMES,
        payment_ids,
        EVENT_TIMES,
        shipping_ids,
        status_ids,
        EVENT_TIMES,
    ]
    staged_order_pools = [
        ORDERS,
        CUSTOMERS + ["14.0", "0011", "77"],
        PRICES,
        dates,
        dates,
        DIM_VALUES,
        dates,
        DIM_VALUES,
        DIM_VALUES,
    ]
    stored_customer_ids = CUSTOMERS[:-12] + [None, "nan"]
    return {
        "landing_files": _generate_landing_files(rng),
        "stg_customer_data": generate_rows(
            80, CUSTOMERS, NAMES, EMAILS[:3], PHONES[:3], LOAD_TIMES
        ),
        "stg_order_data": generate_rows(
            150, *staged_order_pools, dates, DIM_VALUES, LOAD_TIMES
        ),
        "stg_order_item_data": generate_rows(
            150, ORDERS, PRODUCTS, QUANTITIES, PRICES, LOAD_TIMES
        ),
        "stg_product_data": generate_rows(
            60, PRODUCTS, texts, CATEGORIES, PRICES, texts, LOAD_TIMES
        ),
        "stg_inventory_data": generate_rows(
            150, SHELVES, PRODUCTS, QUANTITIES, LOCATIONS, LOAD_TIMES
        ),
        "customer_dim": generate_rows(
            80,
            stored_customer_ids,
            NAMES,
            EMAILS,
            PHONES,
            START_TIMES,
            START_TIMES + [None] * 8,
            [True, False],
        ),
        "value_dims": [
            (
                f"{dimension.name}_{value}",
                dimension.name,
                value,
                START_TIMES[0],
                None,
                value != "Card",
            )
            for dimension in VALUE_DIMENSIONS
            for value in STORED_DIM_VALUES
        ],
        "product_dim": generate_rows(14, PRODUCTS, texts, CATEGORIES, PRICES, texts),
        "order_fact": generate_rows(
            120, fact_ids, *stored_order_pools, texts, texts, texts
        ),
        "order_items_fact": generate_rows(600, ORDERS, PRODUCTS, QUANTITIES, PRICES),
        "inventory_fact": generate_rows(50, SHELVES, PRODUCTS, QUANTITIES, LOCATIONS),
        "order_archive": [
            (i, *row)
            for i, row in enumerate(
                generate_rows(
                    120, ORDERS, CUSTOMERS, STATUSES, START_TIMES[-2:] + LOAD_TIMES
                )
            )
        ],
    }


def _generate_landing_files(rng):
    pools = {
        "customer_id": CUSTOMERS,
        "order_id": ORDERS,
        "product_id": PRODUCTS,
        "inventory_id": SHELVES,
    }
    pools |= {
        "order_customer_id": CUSTOMERS,
        "order_date": DATE_STRINGS + INVALID_DATE_STRINGS,
    }

    def generate_field(column):
        default_pool = {TEXT: _RAW_TEXTS, PRICE: _RAW_PRICES}.get(
            column.dataType, _RAW_QUANTITIES
        )
        text = (rng.choice(pools.get(column.name, default_pool)) or "").replace(
            "\\", "\\\\"
        )
        if rng.random() < 0.7 and not set(text) & set('",\n'):
            return text
        return '"' + text.replace('"', rng.choice(['""', '\\"'])) + '"'

    def generate_record(feed):
        fields = [generate_field(column) for column in feed.schema]
        return ",".join(rng.choice([fields] * 8 + [fields[:2], [*fields, ""], []]))

    files = []
    for feed in FEEDS:
        header = ",".join(feed.columns)
        unix_csv = "\n".join([header, *(generate_record(feed) for _ in range(30))])
        windows_csv = "\r\n".join(
            ["\ufeff" + header, *(generate_record(feed) for _ in range(30)), ""]
        )
        truncated_csv = (
            f'\n{header.upper()}\n{generate_record(feed)}\nx,"never closed\n1,2\n'
        )
        files += [
            (feed.name, content)
            for content in (
                unix_csv,
                windows_csv,
                truncated_csv,
                unix_csv,
                "",
                header,
                header,
            )
        ]
    files.append(("unknown", "a,b\n1,2\n"))
    return [
        (file_id, feed, rng.choice(LOAD_TIMES), content)
        for file_id, (feed, content) in enumerate(files)
    ]
