"""Small source tables covering ties, boundary values, skewed keys and malformed records.

All names, logins, payments and corrupt payloads are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.sources.schemas import TABLE_SCHEMAS

START = datetime(2024, 1, 5)
STAGED_UNTIL = datetime(2024, 2, 1, 12)
LOADED_UNTIL = datetime(2024, 1, 29, 18)
# Midnight, times that round up to the next minute or day, and a time in New York's DST gap.
EDGE_CASE_TIMES = [
    datetime(2024, 1, 20),
    datetime(2024, 1, 21, 10, 15, 59, 700_000),
    datetime(2024, 1, 22, 23, 59, 59, 500_000),
    STAGED_UNTIL,
    LOADED_UNTIL,
    datetime(2024, 3, 10, 2, 30),
]

RESTAURANTS = ["r0"] * 4 + ["r1", "r2", "R2", "r3", "ж4", "r5"]
USERS = ["u0"] * 6 + [f"u{i}" for i in range(1, 16)]
PRODUCTS = ["p0"] * 5 + [f"p{i}" for i in range(1, 14)] + ["🍜", "ｚ"]
NAMES = ["Soup", "soup", " Soup ", "Суп", 'a "b"\nc', "é", "é", "🍜", "", None, 42]
LOGINS = [f"login{i}" for i in range(40)] + [" LOGIN1 ", "É", "é", " ", "", None, 7]
STATUSES = ["CLOSED"] * 8 + [
    "OPEN",
    "DELIVERING",
    "CANCELLED",
    "closed",
    "CLOSED ",
    None,
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "n/a",
    "1e3",
    " 5",
    True,
    [1],
    "12.50",
    -3,
    0.000005,
    1e3,
    10**15,
    0.02,
]


def order(
    restaurant_id: str | None,
    order_ts: datetime,
    status: str = "CLOSED",
    user: str = "u",
) -> str:
    """Build a JSON order document."""
    return json.dumps(
        {
            "date": {"$date": order_ts.isoformat() + "Z"},
            "restaurant": {"id": {"$oid": restaurant_id}},
            "user": {"id": {"$oid": user}},
            "final_status": status,
        }
    )


def restaurant(name: str, **prices: float) -> str:
    """Build a JSON restaurant document with a menu of the given product IDs and prices."""
    menu = [
        {"_id": {"$oid": key}, "name": key, "price": price}
        for key, price in prices.items()
    ]
    return json.dumps({"name": name, "menu": menu})


def make_payment_event(
    event_id: int, event_ts: datetime, order_id: str, **costs: float
) -> tuple:
    """Build an outbox payment row with one unit of each product."""
    zero_bonuses = {"bonus_payment": 0, "bonus_grant": 0}
    lines = [
        {
            "product_id": key,
            "quantity": 1,
            "price": cost,
            "product_cost": cost,
            **zero_bonuses,
        }
        for key, cost in costs.items()
    ]
    payload = {"order_id": order_id, "product_payments": lines}
    return event_id, event_ts, "bonus_transaction", json.dumps(payload)


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all source tables as Parquet, creating empty tables for any not provided."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _make_reused_logins() -> list[tuple]:
    """Build four users linked transitively by shared logins, and four unlinked near-matches."""
    logins = [
        ("c3", "a"),
        ("c1", " A"),
        ("c1", "b"),
        ("c4", "B "),
        ("c4", 8),
        ("c2", "8"),
    ]
    logins += [("d1", "Ü"), ("d2", "ü"), ("d3", "a\t"), ("d3", " "), ("d4", " ")]
    return [
        (user, json.dumps({"login": login}), START + timedelta(days=day))
        for day, (user, login) in enumerate(logins)
    ]


class EdgeCaseSourceGenerator(random.Random):
    """Generate a full set of source tables from a random seed."""

    def tables(self) -> dict[str, list[tuple]]:
        restaurant_feed = self._feed([self._restaurant() for _ in range(50)])
        change_times = [ts for *_, ts in restaurant_feed if ts and ts > START]
        orders = [
            version for i in range(130) for version in self._order(i, change_times)
        ]
        outbox = self._outbox(orders, change_times)
        staging_watermarks, core_watermarks = self._marks(
            sorted({row[0] for row in outbox})
        )
        return {
            "restaurant_docs": restaurant_feed,
            "user_docs": self._feed([self._user() for _ in range(45)])
            + _make_reused_logins(),
            "order_docs": self._feed(orders),
            "bonus_outbox": outbox,
            "bonus_users": self._pulls(
                25, lambda: [self.choice([*USERS, "U1", "gone", None])]
            ),
            "bonus_ranks": self._pulls(6, self._rank),
            "restaurant_collection": self._collection(restaurant_feed),
            "staging_marks": staging_watermarks,
            "core_marks": core_watermarks,
        }

    def _rarely(self, default, *alternatives, chance: float = 0.06):
        return self.choice(alternatives) if self.random() < chance else default

    def _time(self) -> datetime:
        ts = START + timedelta(
            days=self.randrange(50), milliseconds=self.randrange(86_400_000)
        )
        return self._rarely(ts, *EDGE_CASE_TIMES, chance=0.15)

    def _damaged(self, document: dict) -> str | None:
        text = json.dumps(document, ensure_ascii=self.random() < 0.5)
        return self._rarely(
            text, None, "", "null", f"[{text}]", text[:-1], f"{text} x", f" {text}"
        )

    def _feed(self, versions: list[tuple[str, dict, datetime]]) -> list[tuple]:
        rows = []
        for key, fields, ts in versions:
            document = {
                "_id": {"$oid": key},
                **fields,
                "update_ts": {"$date": ts.isoformat()},
            }
            update_ts = self._rarely(
                ts, None, datetime(1970, 1, 1), datetime(1980, 1, 1)
            )
            row = (key, self._damaged(document), update_ts)
            rows += [row] * self._rarely(1, 2, 5, chance=0.2)
        self.shuffle(rows)
        return rows

    def _restaurant(self) -> tuple[str, dict, datetime]:
        def make_item():
            price = self._rarely(
                self.choice([10, 10.0, 10, 12.5]), *EDGE_CASE_AMOUNTS, chance=0.1
            )
            name = self._rarely("Dish", *NAMES, chance=0.2)
            item = {
                "_id": {"$oid": self.choice(PRODUCTS)},
                "name": name,
                "price": price,
            }
            return self._rarely(item, None, 7, {"name": "no id"}, {"_id": "flat"})

        menu = self._rarely(
            [make_item() for _ in range(self.randrange(14))], None, "none", make_item()
        )
        update_ts = self._rarely(self._time(), START, chance=0.2)
        return (
            self.choice(RESTAURANTS),
            {"name": self.choice(NAMES), "menu": menu},
            update_ts,
        )

    def _user(self) -> tuple[str, dict, datetime]:
        key = self.choice(USERS)
        login = self._rarely(key, *LOGINS, chance=0.6)
        return (
            key,
            {"name": self._rarely("Sam", *NAMES, chance=0.2), "login": login},
            self._time(),
        )

    def _order(
        self, index: int, change_times: list[datetime]
    ) -> list[tuple[str, dict, datetime]]:
        order_ts = update_ts = self._rarely(self._time(), *change_times)
        restaurant_id = self._rarely(self.choice(RESTAURANTS), "unknown")
        user = self.choice(USERS)
        versions = []
        for _ in range(40 if index == 0 else self.randint(1, 4)):
            update_ts += timedelta(
                hours=self._rarely(self.choice([0, 0.25, 1, 2]), 400, chance=0.12)
            )
            iso_ts = self._rarely(order_ts, self._time()).isoformat() + self.choice(
                ["Z", "+03:00", ""]
            )
            invalid_dates = [
                "soon",
                "2024-02-30T10:00:00Z",
                "2024-01-09",
                "2100-01-01T00:00:00",
                {},
            ]
            fields = {
                "date": self._rarely(
                    {"$date": self._rarely(iso_ts, *invalid_dates)}, None, iso_ts
                ),
                "restaurant": {
                    "id": self._rarely({"$oid": restaurant_id}, None, {"$oid": "r1"})
                },
                "user": self._rarely(
                    {"id": {"$oid": user}}, None, [], {"id": {"$oid": "new"}}
                ),
                "final_status": self.choice(STATUSES),
            }
            versions.append((f"o{index}", fields, update_ts))
        return versions

    def _line(self):
        quantity = self.randint(1, 3)
        price = self.choice([10, 10, 12.5, 9.99])
        cost = self._rarely(
            round(quantity * price, 2), round(quantity * price + 0.01, 2), 5000
        )
        amounts = {"quantity": quantity, "price": price, "product_cost": cost}
        amounts |= {
            "bonus_payment": self.choice([0, 0, 4]),
            "bonus_grant": self.choice([0, 1, 2]),
        }
        line = {
            name: self._rarely(value, *EDGE_CASE_AMOUNTS)
            for name, value in amounts.items()
        }
        product = self._rarely(self.choice(PRODUCTS), None, "unknown", 7)
        return self._rarely(
            {"product_id": product, **line}, None, "junk", {}, chance=0.02
        )

    def _outbox(self, orders: list[tuple], change_times: list[datetime]) -> list[tuple]:
        events = []
        for key, _, update_ts in self.choices(orders, k=260):
            lines = [self._line() for _ in range(self.randint(1, 6))]
            event_ts = self._rarely(
                update_ts + timedelta(hours=self.choice([-2, 0, 0.25, 2, 3])),
                *change_times,
            )
            for _ in range(self._rarely(1, 2, 3, chance=0.1)):
                payments = self._rarely(
                    self.sample(lines, len(lines)), [], None, lines[0]
                )
                order_id = self._rarely(key, None, "unknown")
                events.append(
                    (event_ts, {"order_id": order_id, "product_payments": payments})
                )
        events.sort(
            key=lambda event: event[0]
            + timedelta(days=self._rarely(0, 20, chance=0.15))
        )

        rows = []
        for position, (event_ts, payload) in enumerate(events, start=-2):
            event_type = self._rarely(
                "bonus_transaction", None, "BONUS_TRANSACTION", "rank_offer"
            )
            event_ts = self._rarely(event_ts, None, datetime(1970, 1, 1), chance=0.03)
            rows += [
                (position * 7, event_ts, event_type, self._damaged(payload))
            ] * self._rarely(1, 2, 9)
        self.shuffle(rows)
        return rows

    def _rank(self) -> list:
        threshold = self._rarely(
            Decimal(self.choice([0, 100, 100, 500])), None, chance=0.2
        )
        return [
            self.choice(["Tin", "Gold", None]),
            self.choice([Decimal(5), None]),
            threshold,
        ]

    def _pulls(self, num_ids: int, make_values) -> list[tuple]:
        snapshot_times = [START + timedelta(days=days) for days in (0, 20, 40)]
        return [
            (key, *make_values(), ts)
            for key in range(num_ids)
            for ts in snapshot_times
            if self.random() < 0.7
        ]

    def _collection(self, feed: list[tuple]) -> list[tuple]:
        latest_ts = {
            key: ts for key, _, ts in sorted(feed, key=lambda row: row[2] or START)
        }
        menu = [
            ("p1", 'a "b"\n🍜', 12.5),
            None,
            (None, None, float("nan")),
            ("p1", "", 1e300),
        ]
        return [
            ("r0", "Soup", menu, latest_ts["r0"]),
            ("r1", None, None, EDGE_CASE_TIMES[-1] + timedelta(microseconds=999)),
            ("r2", "Суп", [("p2", None, float("-inf"))], EDGE_CASE_TIMES[1]),
            ("r3", "Soup", [], None),
            ("new", "", [], START),
        ]

    def _marks(self, event_ids: list[int]) -> tuple[list[tuple], list[tuple]]:
        max_staged_id = event_ids[len(event_ids) // 2]
        rewound_id = event_ids[len(event_ids) // 3]
        invalid_values = [
            "NaT",
            None,
            "2024-02-30 00:00:00",
            "2030-01-01T00:00:00",
            "2030-01-01",
            "9",
        ]
        staging = [
            ("restaurants", str(STAGED_UNTIL - timedelta(days=8))),
            ("orders", f"{STAGED_UNTIL}.000000"),
            *[("orders", text) for text in [str(START), *invalid_values]],
            ("Orders", "2030-01-01 00:00:00"),
            *[
                ("outbox", text)
                for text in [str(max_staged_id), str(rewound_id), "9" * 20, "-5", None]
            ],
        ]
        load_names = ["users", "restaurants", "products", "orders", "fct_product_sales"]
        core = [
            (key, text)
            for key in load_names
            for text in [f"{LOADED_UNTIL}.0", *invalid_values]
        ]
        return tuple(
            [(n, *entry) for n, entry in enumerate(log)] for log in (staging, core)
        )
