"""A small dataset of edge cases for every input table. All data, including corrupt payloads, is synthetic.

One host and one guild account for a third of the rows, rows are duplicated, names differ only in case or Unicode
form, and timestamps cluster at the queries' time boundaries: ten seconds, ten and thirty minutes, a day and a week.
"""

import json
import random

from tests.building import (
    DAY,
    MINUTE,
    timestamp_at,
    make_guild_event,
    make_message,
    make_purchase,
    make_request,
)

# The last two sort differently as UTF-8 and as UTF-16.
_EDGE_CASE_NAMES = [
    "Moth",
    "moth ",
    "caf\u00e9",
    "cafe\u0301",
    'a "b" \\c',
    "line\n",
    "\uff5e",
    "\U0001f989",
]
HOSTS = (
    ["gate.example"] * 12
    + [f"p{i}.example" for i in range(16)]
    + [None, None, "", *_EDGE_CASE_NAMES[2:]]
)
HOSTS += ["GATE.example", "p1.example:80"]
GUILDS = ["moth"] * 12 + [f"guild_{i}" for i in range(16)] + _EDGE_CASE_NAMES
ITEMS = ["edge"] * 6 + [
    "fang",
    "wall",
    "ward",
    "both",
    "Edge",
    "404",
    *_EDGE_CASE_NAMES[2:],
]
PRICES = [
    ("edge", "sword", 5),
    ("fang", "sword", 9),
    ("both", "sword", 2),
    ("both", "shield", 3),
    ("wall", "shield", 7),
    ("ward", "shield", 7),
    ("unsold", "shield", 1),
]
STARTERS = [("moth",), ("guild_0",), ("never_joined",)]

INVALID_PAYLOADS = [
    None,
    b"",
    b"purchase failed",
    b"\x8f\xc0",
    b'{"event_type": "purchase_sword", "Host": "\xff"}',
    b'{"event_type": "purchase_sword", "cost": 1',
    b'[{"event_type": "join_guild"}]',
    b'"join_guild"',
    b"null",
    b"{}",
    b'{"Event_Type": "join_guild"}',
    b'{"event_type": "join_guild", "event_type": null}',
    b'{"event_type": "purchase_sword",}',
    b'{"event_type": "purchase_sword", "cost": NaN}',
    b'{"event_type": "purchase_sword", "Host": "raw\ttab"}',
    b'\xef\xbb\xbf{"event_type": "purchase_sword"}',
]
EDGE_CASE_EVENTS = [
    b'{"event_type": true}',
    b'{"event_type": {"purchase":"guild"}, "cost": -0, "type": 1.5, "Host": false}',
    b'\t\r\n {"event_type" : "join_guild", "guild_name": "moth", "guild_member_cnt": 4000000000000000000} \n',
    rb'{"event\u005ftype": "purchase_sword", "Host": "a\/b\u0000c\\", "type": "\ud83e\udd89", "cost": 1e2}',
    b'{"cost": [{"event_type": "guild"}], "event_type": "purchase_x", "bag": {"a": {"type": "inner"}}}',
    b'{"event_type": "purchase_sword", "_misfit": "x", "cost": 3, "other_fields": 1, "num_fields": 4, "host": "h"}',
]
_EVENT_TYPES = [
    "purchase_sword",
    "purchase_shield",
    "join_guild",
    "leave_guild",
] * 5 + [
    *(
        "default",
        "repurchase_sword",
        "guild_purchase",
        "PURCHASE_SWORD",
        "purchase_sword ",
        "",
        7,
        ["guild"],
    )
]
_NUMBERS = [
    *range(6),
    *range(6),
    -3,
    None,
    "4",
    2.5,
    3.0,
    True,
    10**20,
    {"k": [1, "s"]},
]
_EXTRA_FIELDS = [
    *(
        ("Type", "gift"),
        ("Cost", 1),
        ("timestamp", "now"),
        ("coupon", None),
        ("a.b`c", 1.5),
        ("", True),
    ),
    *(
        ("Referer", "/guild_purchase"),
        ("cost", "last"),
        ("cost", 8),
        ("Host", 7),
        ("item_type", 2),
        ("a_b_c", 2),
    ),
]
_HEADERS = [
    *(
        None,
        ("cost", "0"),
        ("Host", "other.example"),
        ("event_type", "default"),
        ("Type", "gift"),
    ),
    *(("X-Trace", "1"), ("X-Trace", '"2"'), (None, "x"), ("Accept", None)),
]
_UNROUTED_PATHS = [
    None,
    "",
    "/status",
    "/JOIN_GUILD/moth",
    "/join_guild/",
    "/join_guild/moth/",
    "//",
    "x/join_guild/moth",
]
_INVALID_TIMESTAMPS = [
    "",
    "soon",
    "2025-02-30 10:00:00",
    "2025-03-04",
    "2025-03-04 25:00:00",
]


def generate_edge_case_tables(seed=0, num_rows=500):
    """Generate unordered edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_seconds():
        day = choice([0, 0, 0, 1, 7, 7, 8, 21, 36])
        minute = choice([-10, 0, 0, 10, 20, 50, 80])
        return (
            day * DAY
            + minute * MINUTE
            + choice([0, 0, 0, -10, -0.001, 0.001, 9.999, 10])
        )

    def random_event_time():
        return choice(_INVALID_TIMESTAMPS) if rng.random() < 0.03 else random_seconds()

    def add_duplicates(rows):
        rows = (
            rows
            + rng.choices(rows, k=num_rows // 10)
            + [choice(rows)] * (num_rows // 10)
        )
        return rng.sample(rows, len(rows))

    def random_payload():
        field_values = {
            "Host": HOSTS,
            "User-Agent": ["app/1", "app/2"],
            "Accept": ["*/*"],
            "type": ITEMS,
            "cost": _NUMBERS,
        }
        field_values |= {
            "guild_name": [*GUILDS, None],
            "guild_member_cnt": _NUMBERS,
            "tot_guild_member_cnt": _NUMBERS,
        }
        fields = [
            (key, choice(values))
            for key, values in field_values.items()
            if rng.random() < 0.9
        ]
        fields += [
            ("event_type", choice(_EVENT_TYPES)) for _ in range(choice([1, 1, 1, 2]))
        ]
        fields += rng.choices(_EXTRA_FIELDS, k=choice([0, 0, 2]))
        rng.shuffle(fields)
        ensure_ascii = choice([True, False])
        pairs = (
            f"{json.dumps(k)}:{json.dumps(v, ensure_ascii=ensure_ascii, separators=(',', ':'))}"
            for k, v in fields
        )
        text = "{" + choice([",", ",\n "]).join(pairs) + "}"
        return text.replace(
            "purchase", choice(["purchase"] * 5 + ["purch\\u0061se"])
        ).encode()

    def random_path():
        routes = [
            f"/purchase_a_sword/{choice(ITEMS)}",
            f"/purchase_a_shield/{choice(ITEMS)}",
            "/",
            choice(_UNROUTED_PATHS),
        ]
        return choice(
            routes
            + [f"/join_guild/{choice(GUILDS)}"] * 2
            + [f"/leave_guild/{choice(GUILDS)}"] * 3
        )

    def random_headers():
        return choice([None, [], rng.choices(_HEADERS, k=3)])

    messages = add_duplicates(
        [
            (value, random_seconds())
            for value in [
                *INVALID_PAYLOADS,
                *EDGE_CASE_EVENTS,
                *(random_payload() for _ in range(num_rows)),
            ]
        ]
    )
    offsets = sorted(
        rng.sample(range(10**10, 10**10 + 2 * len(messages)), len(messages))
    )
    requests = [
        make_request(
            request_id,
            random_path(),
            random_seconds(),
            choice(HOSTS),
            random_headers(),
            choice(["app/1", None]),
        )
        for request_id in range(num_rows)
    ]
    purchases = [
        make_purchase(
            choice(HOSTS),
            choice([*ITEMS, None]),
            choice([5, 5, 7, 9, 0, -20, None]),
            random_event_time(),
            choice(event_types),
        )
        for event_types in [
            ["purchase_sword", "purchase_sword", "purchase_shield", "repurchase_sword"]
        ]
        * num_rows
    ]
    guild_events = [
        make_guild_event(
            choice(HOSTS),
            choice([*GUILDS, None]),
            random_event_time(),
            choice(event_types),
            choice([0, 0, 1, 1, 2, 3, -1, None]),
        )
        for event_types in [["join_guild", "leave_guild"] * 4 + ["guild_chat"]]
        * num_rows
    ]
    guild_events += [
        make_guild_event("p0.example", "moth", 3 * DAY + minute * MINUTE)
        for minute in range(35)
    ]
    return {
        "topic_messages": [
            make_message(offset, value, seconds, choice([0, 0, 0, 1, 5]))
            for offset, (value, seconds) in zip(offsets, messages)
        ]
        + [make_message(3, {"event_type": "join_guild"}, partition=9)],
        "api_requests": add_duplicates(requests),
        "landed_purchases": add_duplicates(
            [row for row in purchases if row[3] != "p3.example"]
        ),
        "landed_sword_purchases": add_duplicates(
            [row for row in purchases[10:] if row[5] == "purchase_sword"]
        ),
        "landed_guilds": add_duplicates(guild_events),
        "item_prices": PRICES,
        "starter_guilds": STARTERS,
        "player_reviews": [
            (
                review_id,
                choice(HOSTS),
                timestamp_at(random_seconds()),
                choice([True, False, None]),
            )
            for review_id in range(40)
        ],
    }
