"""Generate small standard tables with many ties, boundary values, nulls and malformed messages.

All names, addresses and corrupted texts here are synthetic.
"""

import json
import random
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from millrace.schemas import MESSAGE_SCHEMA
from millrace.sources.dataset import SALES_TOPIC, TABLE_SCHEMAS, TOPICS
from tests.support import make_arrow_table

FIRST_HOUR = datetime(2024, 2, 29, 19)
IDS = [7] * 8 + [*range(-1, 12), 2**63 - 1, -(2**63)]
JSON_IDS = [*IDS, None, "3", " +4 ", "x", "", True, 2**63]
NAMES = ["ann", "ann", "Ann", "ann ", "", None, "é", "é", "\U0001f600", "～"]
JSON_NAMES = [*NAMES, 12, False, 'line\nbreak "\\\0', "ü" * 129, "n" * 256]
EMAILS = [
    None,
    "",
    "no-at-sign",
    "a@one.example",
    " A@ONE.example ",
    "b@one.example",
    "b@c@É.test",
    "trailing@",
    "none@placeholder.invalid",
]
TIMES = [
    None,
    "",
    "2023-03-12 02:30:00",
    "2023-03-12 02:30:00.123999999",
    "2023-03-12T02:30:00.5Z",
    "2023-02-30 00:00:00",
    "2023-03-12",
    "2023-03-12 02:30:00 or so",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" \n",
    b"\xff{}",
    b"[{}]",
    b"null",
    b"{'id':1}",
    b'{"id":1',
    b"text",
]
SOURCES = [
    *[{"db": "shop", "table": "members"}] * 5,
    {"db": "Shop", "table": "members"},
    {"db": "a/b=c", "table": ""},
    {"db": "a/b=c"},
    {"table": 5},
    "members",
    None,
]


class EdgeCaseGenerator(random.Random):
    def time(self):
        """Return a random timestamp on or near a 30-minute boundary."""
        jitter = self.choice([0, 0, 0, 0, 1, -1, 5000, 9999, 10000, 15000, 60000])
        return FIRST_HOUR + timedelta(
            minutes=30 * self.randrange(20), milliseconds=jitter
        )

    def record(self, **choices):
        return {
            name: self.choice(choices[name]) for name in choices if self.random() < 0.9
        }

    def activity(self):
        ids = JSON_IDS + list(range(100, 160))
        return self.record(
            id=ids, username=JSON_NAMES, USERNAME=["other"], extra=[{"id": 1}]
        )

    def user(self):
        user_id = self.choice([self.choice(JSON_IDS), self.randrange(100, 140)])
        is_chained = user_id in range(100, 140)
        emails = (
            [f"{user_id + step}@chain.example" for step in (0, 1)]
            if is_chained
            else EMAILS
        )
        return self.record(
            id=[user_id], username=NAMES[:6], email=emails, created_at=TIMES[:4]
        )

    def image(self, key):
        if self.random() < 0.08:
            return self.choice([None, [], 5, '{"id":1}'])
        if self.random() < 0.4:
            return {"id": key, "name": "same"}
        extra_fields = {
            "phone": [None, "+0 00"],
            "logins": [1, "2", "x"],
            "tags": [[], {}, 1.5],
        }
        times = [*TIMES, 5]
        return self.record(
            id=[key], name=JSON_NAMES, email=EMAILS, created_at=times, **extra_fields
        )

    def change(self):
        old_key = self.choice([*JSON_IDS, *JSON_IDS, *range(12, 50)])
        new_key = self.choice([old_key, old_key, self.choice(JSON_IDS)])
        commit_ms = (self.time() - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
        envelope = self.record(
            ts_ms=[commit_ms, commit_ms, str(commit_ms), None], source=SOURCES
        )
        op = self.choice([*"ccruuuuuudd", "C", None])
        return {
            "before": self.image(old_key),
            "after": self.image(new_key),
            "op": op,
            **envelope,
        }

    def sale(self):
        """Generate a marker or CDC event for one of a few dozen transactions, or a standalone event."""
        txn_ids = [*range(40), "a", "A", "", None]
        keys = [*range(-1, 25), "3", None]
        if self.random() < 0.3:
            event_counts = [0, 1, 1, 2, 2, "2", 3, 9, -1, 2**63 - 1, None]
            return self.record(
                status=["END", "END", "BEGIN", "end"],
                id=txn_ids,
                event_count=event_counts,
            )
        fields = {
            "member_id": JSON_IDS,
            "status": NAMES,
            "order_id": keys,
            "quantity": [1, "x"],
        }
        tables = [*["orders", "order_lines"] * 4, "Orders", "members"]
        return {
            "before": self.record(id=keys),
            "after": self.record(id=keys, amount_cents=[5, -(2**63)], **fields),
            "op": self.choice([*"cccruuud", None]),
            "source": self.record(
                table=tables, pos=[2**53 + step for step in range(9)]
            ),
            "transaction": self.record(
                id=txn_ids, total_order=[1, 1, 2, 2, 3, "3", 0, 2**63 - 1]
            ),
            **self.record(status=[None] * 9 + ["END"], id=txn_ids, event_count=[0]),
        }

    def topic(self, make_payload):
        """Yield messages in arrival order, with offset gaps of widely varying sizes."""
        offsets = Counter()
        arrivals = sorted((self.time(), self.choice([0, 0, 1, 5])) for _ in range(500))
        for arrived_at, partition in arrivals:
            offsets[partition] += self.choice([1, 1, 1, 2, 40_000, 2**32])
            value = json.dumps(
                make_payload(), ensure_ascii=self.random() < 0.5
            ).encode()
            value = self.choice(MALFORMED_PAYLOADS) if self.random() < 0.08 else value
            key = self.choice([None, b"", b"\xff", b"hot", b"hot", self.randbytes(2)])
            yield offsets[partition], partition, arrived_at, key, value

    def event(self):
        event_time = self.time()
        delay = timedelta(seconds=self.choice([0, 0, 0, -2, 10, 15, 3600]))
        return (
            self.choice([7, 7, 7, 1, 2, 3, -1, None]),
            self.choice([1, 1, 1, *range(2, 9), None]),
            self.choice([1, 1, 5, 6, 0, None]),
            self.choice(["view", "view", "view", "cart", "buy", "VIEW", "buy ", None]),
            self.choice([event_time] * 12 + [None, datetime(2001, 4, 1, 0, 30)]),
            event_time + delay,
        )

    def commit(self, topics):
        topic = self.choice(TOPICS)
        offset, partition, *_ = self.choice(topics[topic])
        consumer_group = self.choice(["replica-warehouse", "other"])
        topic_name = self.choice([topic, topic, topic.upper()])
        return (
            consumer_group,
            topic_name,
            self.choice([partition, 9]),
            offset + self.randint(-1, 1),
            self.time(),
        )


def generate_edge_case_tables(seed=1):
    gen = EdgeCaseGenerator(seed)
    payload_factories = zip(TOPICS, (gen.activity, gen.user, gen.change), strict=True)
    topics = {name: list(gen.topic(factory)) for name, factory in payload_factories}
    events = [gen.event() for _ in range(600)]
    users = [(key, gen.choice(NAMES), gen.choice(EMAILS)) for key in range(4, 20)]
    return {
        **topics,
        "behavior_log": events + events[:60],
        "member_dump": [
            (*user, gen.choice(TIMES), datetime(2024, 3, 1)) for user in users
        ],
        "user_target": [
            (*user, gen.choice([None, gen.time()]), None) for user in users
        ],
        "group_offsets": [gen.commit(topics) for _ in range(60)] * 2,
        SALES_TOPIC: list(gen.topic(gen.sale)),
    }


def write_edge_case_tables(output_dir, seed=1):
    for name, rows in generate_edge_case_tables(seed).items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS.get(name, MESSAGE_SCHEMA)),
            f"{output_dir}/{name}.parquet",
        )
