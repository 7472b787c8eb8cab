"""Seeded generators for small input tables that consist mostly of edge cases.

All values are synthetic, and the malformed response bodies are intentional.
"""

import json
from datetime import date, timedelta
from random import Random

from storetally.schemas import CARTS, DIMENSIONS, PATH
from storetally.sources.report_pages import PAGE_SIZE, REPORTS
from tests.rows import (
    THROTTLED,
    TODAY,
    YESTERDAY,
    at,
    brand,
    catalog_page,
    fact,
    line,
    listed,
    mapping_row,
    marker,
    report_page,
    visit,
)

SPECIAL_CHARS_TAG = "É's shop/x=1"
BRAND_TAGS = ["a", "a", "a", "A", SPECIAL_CHARS_TAG, "unset", "unlisted"]
# Dates around the season boundaries and DST transitions in other time zones.
DAYS = [
    date(2025, 9, 30),
    date(2025, 10, 1),
    date(2025, 10, 5),
    date(2025, 11, 2),
    date(2025, 11, 4),
    YESTERDAY,
    TODAY,
]
HANDLES = ["ring", "ring/", "Ring", "bolt", "crème", "茶", "cup", "cap", "x" * 240]
PRODUCT_IDS = [1, 2, 3, 9, 10, 15, -5, 2**63 - 1]
TITLES = ["Ring", "ring", "Bolt", "Zoë", "\U0001f48d", "Ａ", "", None]
PRODUCT_TYPES = ["Jewellery", "Tools", "Unknown", "", None]
STATUSES = ["active", "active", "Active", "draft", "", None]
PATHS = [
    *(f"/products/{handle}" for handle in HANDLES),
    *["/products/ring"] * 5,
    *[
        "/products/bolt//",
        "/products/bolt ",
        "/products/BOLT?v=1",
        "/products/crme",
        "/products/cp",
        "/products/",
    ],
    *["/products/" + "x" * 239 + "y", "/" + "é" * 600, "/", "//", "", None],
]
DIMENSION_VALUES = {
    "landing_page_type": ["Product", "Product", "Unknown", "t" * 101, "", None],
    PATH: PATHS,
    "utm_source": ["search", "(none)", "", None],
    "utm_medium": ["cpc", None],
    "utm_campaign": [
        "sale",
        "SALE",
        "sale ",
        "été",
        "été",
        "ETE",
        "й",
        "и",
        "(none)",
        'a"\t\n',
        "",
        None,
    ],
    "utm_content": [None, None, None, "c" * 256],
    "utm_term": [None, None, ""],
    "referrer_name": ["web", "", None],
}
COUNT_CELLS = [
    0,
    1,
    2,
    640,
    "7",
    "10.0",
    20.0,
    "007",
    999_999_999,
    None,
    "",
    "x",
    -1,
    1.5,
    "1 ",
    "1\n",
    True,
    10**9,
]
HOUR_CELLS = [0, 9, 9, 12, "12", "23.0", 23, 24, -1, 1.5, "", None]
MALFORMED_RESPONSES = [
    {"status": 500},
    {"status": None, "body": None},
    {"body": "<html>Bad gateway</html>"},
    {"body": '{"data": {"reportQuery": {"tableData": {"rows": [['},
    {"body": '{"products": []} trailing'},
    {"body": "[]"},
    {"body": ""},
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "brands": [
            brand("a", 3, brand_name=""),
            brand("b", 3, brand_name="Without data"),
            brand("A", 7),
            brand(SPECIAL_CHARS_TAG, 7),
            brand("unset", 1, shop_name="", db_database=None),
        ],
        "sync_state": [
            marker("2025-11-11T00:00:00"),
            marker("2025-11-11", brand="A"),
            marker(None, brand="b"),
            marker("2025-11-11", brand=SPECIAL_CHARS_TAG, key_name="another_job"),
        ],
        "store_sessions": _add_duplicates(
            rng, [_random_visit(rng, index) for index in range(900)]
        ),
        "order_lines": _add_duplicates(
            rng, [_random_order_line(rng) for _ in range(700)]
        ),
        "product_mapping": [_random_mapping_row(rng) for _ in range(45)],
        "session_snapshot": [_random_fact(rng) for _ in range(400)],
        "catalog_pages": _add_duplicates(
            rng, [page for index in range(60) for page in _random_sync(rng, index)]
        ),
        "report_pages": _add_duplicates(
            rng, [page for index in range(150) for page in _random_fetch(rng, index)]
        ),
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Duplicate some rows once, and add skew by repeating one row until it makes up about a third of the table."""
    hot_row = min(rng.sample(rows, 3), key=lambda row: len(str(row)))
    rows = rows + rng.sample(rows, len(rows) // 10) + [hot_row] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _random_dimensions(rng: Random) -> dict:
    return {name: rng.choice(values) for name, values in DIMENSION_VALUES.items()}


def _random_visit(rng: Random, index: int) -> dict:
    boundary_offset = timedelta(microseconds=rng.choice([0, 0, -1, 1]))
    started_at = (
        at(rng.choice(DAYS), rng.choice([0, 8, 11, 12, 12, 23])) + boundary_offset
    )
    return visit(
        started=started_at,
        cart=rng.choice([True, False, None]),
        brand=rng.choice(BRAND_TAGS),
        session_id=rng.choice(
            [index, -index - 1, 2**63 - 1 - index, (index + 1) << 32]
        ),
        received_at=started_at
        + timedelta(seconds=rng.choice([0, 0.5, -90, 1800, 3 * 86400])),
        human_or_bot_session=rng.choice(
            ["human"] * 6 + ["bot", "bot", "Human", "", None]
        ),
        **_random_dimensions(rng),
    )


def _random_order_line(rng: Random) -> dict:
    day = rng.choice(DAYS)
    return line(
        rng.choice([*map(str, range(25)), "", None]),
        rng.choice(
            [
                *map(str, PRODUCT_IDS),
                "1",
                "1",
                "2",
                "2",
                "3",
                "01",
                "gift,card",
                "",
                None,
            ]
        ),
        rng.choice([1, 1, 1, 2, 5, 0, -1, None]),
        rng.choice([10, 10, 19.99, 0.01, 0, -3, None]),
        rng.choice([None, 0, 2.5, 100, -1]),
        brand=rng.choice(BRAND_TAGS),
        created_dt=rng.choice([day] * 9 + [None]),
        created_hr=rng.choice([0, 4, 9, 12, 12, 23, -1, 24, None]),
        line_item=rng.choice(TITLES),
        loaded_at=at(day, rng.choice([12, 23, 100])),
    )


def _random_mapping_row(rng: Random) -> dict:
    return mapping_row(
        rng.choice(PRODUCT_IDS),
        rng.choice(
            [*(f"/products/{handle}" for handle in HANDLES), "/", "/products/bolt/"]
        ),
        rng.choice(TITLES),
        brand=rng.choice(BRAND_TAGS),
        status=rng.choice(STATUSES),
        product_type=rng.choice(PRODUCT_TYPES),
        last_synced_at=rng.choice(
            [at(YESTERDAY), at(YESTERDAY), at(DAYS[0]), at(TODAY, 40)]
        ),
    )


def _random_fact(rng: Random) -> dict:
    dimensions = _random_dimensions(rng)
    return fact(
        sessions=rng.choice([1, 1, 3, 640, 2**31 - 1, 0, None]),
        carts=rng.choice([0, 1, 23, None]),
        day=rng.choice(DAYS),
        brand=rng.choice(BRAND_TAGS),
        product_id=rng.choice(["1", "9", "", None]),
        product_title=rng.choice(TITLES),
        **dimensions
        | {name: dimensions[name] or "" for name in ("landing_page_type", PATH)},
    )


def _random_attempts(
    rng: Random, page: dict, throttles: list[dict], failures: list[dict]
) -> list[dict]:
    """Return the attempts for one page: optional throttling, then a successful, missing, failed or duplicate response."""
    overrides = [
        rng.choice(throttles) for _ in range(rng.choice([0] * 12 + [1, 2, 7, 8]))
    ]
    overrides += rng.choice(
        [[{}]] * 9 + [[], [rng.choice(failures)], [rng.choice(failures), {}], [{}, {}]]
    )
    return [
        page | override | {"attempt": attempt}
        for attempt, override in enumerate(overrides, 1)
    ]


def _random_sync(rng: Random, index: int) -> list[dict]:
    started_at = at(
        rng.choice([*DAYS, TODAY, TODAY]), rng.choice([0, 12, 23.9])
    ) + timedelta(seconds=index)
    run_fields = {"brand": rng.choice(BRAND_TAGS), "run_at": started_at}
    num_pages = rng.randint(1, 3)
    responses = []
    for page in range(1, num_pages + 1):
        products = [
            listed(
                rng.choice([*PRODUCT_IDS, 100 + index, None]),
                rng.choice([*HANDLES, f"new-{index // 3}", "", None]),
                title=rng.choice(TITLES),
                status=rng.choice(STATUSES),
                **rng.choice(
                    [{"product_type": rng.choice(PRODUCT_TYPES)}, {"tags": ["extra"]}]
                ),
            )
            for _ in range(rng.choice([0, 2, 3, 4, 4]))
        ]
        response = catalog_page(
            products, page, more=page < num_pages or rng.random() < 0.1, **run_fields
        )
        responses += _random_attempts(
            rng, response, [{"status": 429}], [*MALFORMED_RESPONSES, {"body": "{}"}]
        )
    return responses


def _random_fetch(rng: Random, index: int) -> list[dict]:
    day = rng.choice([*DAYS, TODAY])
    started_at = at(day, rng.choice([12, 24, 60])) + timedelta(seconds=index)
    run_fields = {
        "brand": rng.choice(BRAND_TAGS),
        "report": rng.choice(REPORTS),
        "run_at": started_at,
    }
    throttles = [
        {"body": THROTTLED},
        *(
            {"status": 429, "retry_after": delay}
            for delay in ("2.5", "0", "soon", None)
        ),
    ]
    error_payloads = [
        {"data": {"reportQuery": {"tableData": {}, "parseErrors": ["Unknown column"]}}},
        {
            "data": {"reportQuery": {"tableData": {}}},
            "errors": [{"message": "Partial"}],
        },
        {"data": {"reportQuery": {"tableData": None}}},
        {"data": {"reportQuery": {"tableData": {}}}, "errors": []},
    ]
    failures = MALFORMED_RESPONSES + [
        {"body": json.dumps(payload)} for payload in error_payloads
    ]
    page_sizes = rng.choice(
        [[9]] * 30 + [[0], [0], [3, 3], [PAGE_SIZE], [PAGE_SIZE, 0], [PAGE_SIZE + 1, 4]]
    )
    responses = []
    for page, size in enumerate(page_sizes):
        columns = rng.sample(
            [*DIMENSIONS, "hour_of_day", "sessions", CARTS, "unused"], 12
        )
        rows = [
            None,
            *(_random_report_row(rng, columns) for _ in range(size)),
            7,
            '{"sessions": 1}',
        ]
        response = report_page(
            rows, columns, day, page_offset=page * PAGE_SIZE, **run_fields
        )
        responses += _random_attempts(rng, response, throttles, failures)
    return responses


def _random_report_row(rng: Random, columns: list[str]) -> dict | list:
    cells = _random_dimensions(rng) | {
        name: rng.choice(COUNT_CELLS + [1] * 9) for name in ("sessions", CARTS)
    }
    cells["hour_of_day"] = rng.choice(HOUR_CELLS)
    positional_row = [cells.get(name) for name in columns]
    return rng.choice(
        [
            cells,
            cells,
            positional_row,
            positional_row + ["surplus"],
            positional_row[:-2],
        ]
    )
