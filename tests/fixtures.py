"""Hand-made change events for edge cases; names, e-mails and ids are made up
for the tests."""

from __future__ import annotations

import datetime as dt
import json

BASE_EPOCH = 1772359200  # 2026-03-01 10:00:00 UTC
AS_OF = dt.date(2026, 3, 1)

# (#, _id, change type, time, (second offset, counter), email, country, birthday)
EDGE_EVENTS = [
    (1, "a", "INSERT", "10:00:59", (59, 1), "a@gmail.com", "DE", "1996-12-31"),
    (2, "a", "UPDATE", "10:01:01", (61, 1), "a@yahoo.com", "DE", "1996-12-31"),
    (3, "b", "INSERT", "10:00:00", (0, 1), "b@yahoo.com", "ES", "1980-06-15"),
    (4, "b", "DELETE", "10:05:00", (300, 1), None, None, None),
    (5, "c", "DELETE", "10:02:00", (120, 1), None, None, None),
    (6, "d", "INSERT", "10:03:00.1", (180, 9999), "d@icloud.com", "DE", None),
    (7, "d", "UPDATE", "10:03:00.2", (180, 10000), "d@gmail.com", "DE", None),
    (8, "e", "INSERT", "10:00:10", (10, 1), "e@outlook.com", "CH", "2000-01-01"),
    (9, "e", "DELETE", "10:02:10", (130, 1), None, None, None),
    (10, "e", "INSERT", "10:04:10", (250, 1), "e@gmail.com", "CH", "2000-01-01"),
    (11, "f", "INSERT", "10:06:00", (360, 1), "no-at-sign", "ES", "1975-01-01"),
    (12, "g", "INSERT", "10:07:00", (420, 1), None, "ES", "1990-01-01"),
    (13, "h", "INSERT", "10:08:00", (480, 1), "h1@gmail.com", "DE", "1985-05-05"),
    (14, "h", "UPDATE", "10:09:00", (540, 1), "h2@gmail.com", "DE", "1985-05-05"),
    (15, "z", "INSERT", "10:10:00", (600, 1), "z@gmail.com", "DE", None),
]


def event(n, _id, change, time, keys, email, country, birthday, obj=None, **extra) -> dict:
    hh, mm, rest = time.split(":")
    ts = f"2026-03-01T{hh}:{mm}:{float(rest):09.6f}Z"
    if change == "DELETE":
        payload = {"_id": _id}
    else:
        payload = {"_id": _id, "firstname": "F" + _id, "lastname": "L" + _id}
        if email is not None:
            payload["email"] = email
        if birthday is not None:
            payload["birthday"] = birthday
        payload["address"] = {"street": "1 Test Way", "city": "Testville", "country": country,
                              "latitude": 1.5, "longitude": 2.5}
    e = {
        "uuid": f"00000000-0000-0000-0000-{n:012d}",
        "read_timestamp": ts.replace("T1", "T2"),
        "source_timestamp": ts,
        "object": obj or ("orders" if n == 15 else "users"),
        "read_method": "change-stream",
        "stream_name": "users-stream",
        "sort_keys": [BASE_EPOCH + keys[0], keys[1]],
        "source_metadata": {"database": "app", "collection": "users", "primary_keys": ["_id"],
                            "change_type": change, "is_deleted": change == "DELETE",
                            "cluster_time": {"t": BASE_EPOCH + keys[0], "i": keys[1]}},
        "payload": payload,
    }
    e.update(extra)
    return e


def edge_lines() -> list[tuple[str, int, dt.datetime, str]]:
    """The 15 events as landed lines; event 9 is delivered last."""
    order = [r for r in EDGE_EVENTS if r[0] != 9] + [r for r in EDGE_EVENTS if r[0] == 9]
    landed = dt.datetime(2026, 3, 1, 11, 0, 0)
    return [("users/2026/03/01/10/00/events-test.jsonl", i + 1, landed, json.dumps(event(*r)))
            for i, r in enumerate(order)]
