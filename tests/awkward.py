"""Small input tables covering edge cases. All data, including the malformed lines, is synthetic."""

import itertools
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from footfall.operators.requests import CATEGORY_PATH, PRODUCT_PATH, SEARCH_PATH
from tests.support import category_click, click, make_line_rows, make_log_line, search

ROBOT_ID = "900"
CUSTOMERS = [str(number) for number in range(1, 25)] + ["007", "0"]
EDGE_CASE_IDS = [
    None,
    "",
    "NULL",
    "nUlL",
    " 7",
    "7 ",
    "\uff17",
    "a,b",
    "[x]",
    "nullx",
    "\U0001f600",
    "\uffee",
]
EDGE_CASE_APPS = [
    "/",
    "shop",
    " /shop",
    "/a b",
    "/a\x0b",
    "/a\r",
    "/a\u00a0",
    "//",
    "/" + "x" * 300,
    "",
]
KEYWORDS = [
    "steel",
    "steels",
    "Steel",
    "st",
    "red oak",
    "钢材",
    "e\u0301tain",
    "étain",
    "\U0001f600\U0001f600",
    "\uffee",
]
EDGE_CASE_TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "2024-02-29 23:59:59.999 +0800",
    "2024-04-01 00:00:00",
    "2024-04-01 00:00:01",
    "2024-03-25 00:00:00",
    "1969-12-31 23:59:59",
    "1970-01-01 00:00:00",
    "1582-10-10 10:00:00",
    "2031-03-04 05:06:07",
    "0000-01-01 00:00:00",
    "2024-02-30 10:00:00",
    "2024-03-05 24:00:00",
    "2024-03-05 10:00:60",
    "2024-3-5 10:00:00",
    "2024-03-05T10:00:00",
    " 2024-03-05 10:00:00",
    "2024-03-05 10:00:0 ",
    "\uff12\uff10\uff12\uff14-03-05 10:00:00",
    "2024-03-05",
    " ",
    "\r",
    "",
]
EDGE_CASE_ARGUMENTS = [
    "[]",
    "[",
    "]",
    "[1",
    "1]",
    "[ ]",
    "[[]]",
    '[",,"]',
    '["1,1",null,NULL," 2",02,]',
    '[{"parentID":null}]',
    '[{"parentID": "3"}]',
    "[a:b:c]",
    "[x:]",
    '[1,"7",x," \u3000pad ",9]',
    '[1,null,x," NULL "]',
    '[1,,x,"cut, here"]',
    "[1,7\u2028,x,a\rb]",
    "[1,7\x00,x,a\\tb]",
]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    lines = _generate_log_lines(rng)
    listed_files = sorted(
        {file_name for file_name, _, _ in lines} - {"unlisted.log"}
    ) + ["empty.log"]
    first_delivery = datetime(2024, 3, 10, 2, 30)
    name_ids = range(-5, 131)
    review_days = [date(2024, 3, day) for day in range(18, 30)]

    def sample_row(*column_values: Sequence) -> tuple:
        return tuple(map(rng.choice, column_values))

    subscription_values = (
        [*CUSTOMERS, ROBOT_ID, None, ""],
        [*"123456", *EDGE_CASE_IDS],
        [*"123", None],
    )
    reviewed_ids = [*CUSTOMERS, ROBOT_ID, *EDGE_CASE_IDS]
    return {
        "log_lines": lines,
        "log_files": [
            (file_name, first_delivery + timedelta(days=5 * (i // 2)))
            for i, file_name in enumerate(listed_files)
        ],
        "activity_lines": list(enumerate(_generate_activity_lines(rng))),
        "interest_points": _points(rng),
        "product_subscriptions": [sample_row(*subscription_values) for _ in range(250)],
        "product_catalog": [
            (str(key), *sample_row([*"123", None, "NULL"], ["ore", None]))
            for key in ["", *range(2, 30)]
        ],
        "company_names": list(
            enumerate(_generate_names(rng, 90), start=name_ids.start)
        ),
        "lead_names": list(
            enumerate(_generate_names(rng, 25) + ["UNSEEN WORDS", "UNSEEN LTD"])
        ),
        "name_reviews": [
            (key, *sample_row(name_ids, name_ids, [True, False, None], review_days))
            for key in range(60)
        ],
        "partner_lines": lines[::3],
        "robot_reviews": [
            (key, *sample_row(reviewed_ids, [True, False, None], review_days[5:9]))
            for key in range(90)
        ],
    }


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for _ in range(500):
        customer = (
            ROBOT_ID
            if rng.random() < 1 / 3
            else rng.choice(CUSTOMERS[: rng.randint(1, len(CUSTOMERS))])
        )
        timestamp = datetime(2024, 3, 4) + timedelta(
            minutes=10 * rng.randrange(28 * 144)
        )
        for _ in range(rng.randint(1, 9)):
            timestamp += timedelta(
                seconds=rng.choice([0, 1, 599, 600, 601, 1799, 1800, 1801])
            )
            products = (
                range(1, 400)
                if customer == ROBOT_ID
                else range(int(customer) % 3 * 8, int(customer) % 3 * 8 + 12)
            )
            candidate_lines = [
                click(customer, ",".join(map(str, rng.sample(products, 2))), timestamp),
                category_click(customer, rng.randint(1, 3), timestamp),
                search(
                    customer,
                    rng.choice(KEYWORDS),
                    timestamp,
                    group=rng.choice([*range(1, 14), "null"]),
                ),
                make_log_line(
                    customer,
                    timestamp,
                    app=rng.choice(["/shop", "/SHOP", "/a/../b=%c", "/店"]),
                ),
            ]
            lines += [rng.choice(candidate_lines)] * rng.choice([1, 1, 1, 2])
    lines += [
        make_log_line("", f"2024-03-{day:02d} 02:15:00", app="/feed")
        for day in [*range(4, 12), *[11] * 12]
    ]
    lines += [
        click(ROBOT_ID, hour, datetime(2024, 3, 15, hour, minute))
        for hour in range(24)
        for minute in range(60)
    ]
    lines += [search("3", "fad", f"2024-03-{day} 09:00:00") for day in (28, 29, 30, 31)]
    lines += [
        make_event("2", "5", timestamp)
        for make_event in (click, category_click, search)
        for timestamp in EDGE_CASE_TIMESTAMPS
    ]
    for path in (PRODUCT_PATH, CATEGORY_PATH, SEARCH_PATH):
        lines += [
            make_log_line("4", path=path, args=args) for args in EDGE_CASE_ARGUMENTS
        ]
    lines += [
        click(customer, "1")
        for customer in [*EDGE_CASE_IDS[1:], "7\u2028", "null\u0085"]
    ]
    lines += [make_log_line(app=app) for app in EDGE_CASE_APPS]
    lines += [
        make_log_line(path=path)
        for path in (
            "/",
            "",
            "home",
            "/a\x0c",
            f"{PRODUCT_PATH}/",
            "/mobile/query\u2028Search",
        )
    ]
    lines += [
        "",
        " ",
        "\t\t\t\t",
        make_log_line() + "\t",
        make_log_line()[:-20],
        make_log_line() + make_log_line(),
        "# a stray comment",
        '"' + make_log_line(),
    ]
    rng.shuffle(lines)
    file_names = ["a.log", "A.log", "_b c=%.log", "日志.log", "unlisted.log"]
    rows = [
        row
        for i, file_name in enumerate(file_names)
        for row in make_line_rows(file_name, lines[i :: len(file_names)])
    ]
    return rows + [
        *make_line_rows("comment-only.log", []),
        *make_line_rows("garbage-only.log", ["garbage"]),
        ("starts-with-data.log", 1, click("1", "1")),
        ("starts-with-data.log", 2, click("1", "1")),
        ("starts-blank.log", 1, ""),
        ("starts-blank.log", 2, click("1", "2")),
        ("no-first-line.log", 2, click("1", "3")),
        ("no-first-line.log", 10**12, click("1", "4")),
    ]


def _generate_activity_lines(rng: random.Random) -> list[str]:
    counts = ["", "NULL", "NULL", "1", "3", "007", "0", "-4", "9999999999"]
    counts += ["10000000000", "+1", "1.0", " 1", "-", "\uff11"]
    dates = ["2024-02-01"] * 2 + [
        "null",
        "",
        "2024-02-30",
        "2024-2-1",
        "2024-02-01 ",
        "2024-02-01\textra",
        "\tx",
    ]
    column_values = [
        ["1", "2", "02", " 2", "null"],
        ["", "NULL", "a", "b", "A"],
        ["", "1", "2"],
        counts,
        dates,
    ]
    return ["\t".join(map(rng.choice, column_values)) for _ in range(900)] + [
        "",
        "\t\t\t\t",
        "1\ta\t1",
        "\t\t\t\tNULL",
    ]


def _points(rng: random.Random) -> list[tuple]:
    rows = [
        (customer, str(product), rng.choice([1, 5, 5, 10, 0, -5, None]))
        for i, customer in enumerate(CUSTOMERS + EDGE_CASE_IDS)
        for product in rng.choices(range(i % 3 * 6, i % 3 * 6 + 9), k=10)
    ]
    rows += [
        (customer, product, 5) for customer in ("1", "4") for product in EDGE_CASE_IDS
    ]
    rows += [(f"twin{i}", product, i + 1) for i in range(4) for product in "012"]
    rows += [(f"fan{i}", "0", 2**31 - 1) for i in range(3) for _ in range(2)]
    rows += [
        (f"hoarder{size}", f"bulk{i}", 1)
        for size in (100, 200, 300)
        for i in range(size)
    ]
    rows += [
        (f"trader{i}", product, 1)
        for i in range(12)
        for product in ("ore", "\uffee", "\U0001f600")[i // 11 :]
    ]
    return rows


def _generate_names(rng: random.Random, count: int) -> list[str | None]:
    brands = ["".join(letters) for letters in itertools.product("KMT", "AO", "RLX")]
    parts = [
        ["NORVIK", "Norvik", "ELMSTAD", ""],
        brands,
        ["ORE", "OAK", "", ""],
        ["LTD", "LTD", "LTD.", "CO", ""],
    ]
    names = [" ".join(map(rng.choice, parts)) for _ in range(count)]
    long_names = [" ".join(f"W{i}" for i in range(size)) for size in (120, 140, 290)]
    edge_case_names = [
        None,
        "",
        "  ",
        "X X",
        "Y Y Y",
        "LTD",
        "KAR\tLTD",
        "KAR\u3000LTD",
        "CAFÉ LTD",
        "CAFE\u0301 LTD",
    ]
    return names + long_names + edge_case_names * 2 + ["X", "LTD KAR", " KAR  LTD "]
