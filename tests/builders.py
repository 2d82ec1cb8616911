"""Small raw exports built in tests, with odd rows on purpose."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from storelens.plans.model import StarModel
from storelens.sources.exports import Exports
from storelens.sources.schemas import EXPORTS

CHANNELS = [
    (0, "Unknown"), (1, "Organic Search"), (2, "Paid Search"), (3, "Social Media"),
    (4, "Email"), (5, "Direct"), (6, "Referral"), (7, "Affiliate"),
]


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def customer(cid, segment="Regular", channel=1, signup="2022-01-01", first="Ann", last="Lee", gender="female",
             country="Canada", exported="2025-01-01 00:00:00"):
    return (cid, first, last, gender, country, segment, channel, d(signup), ts(exported))


def order(oid, cid, when, status="Delivered", total=10, days=3, coupon=None, pay="Card", loaded=None):
    return (oid, cid, ts(when), status, money(total), days, coupon, pay, ts(loaded or when))


def item(oid, pid, qty=1, price=10, disc=0, total=None):
    line = money(total if total is not None else (qty or 0) * price)
    return (oid, pid, qty, money(price), Decimal(str(disc)).quantize(Decimal("0.01")), line)


def product(pid, name="Thing", category="Toys", sub="Blocks", brand="B", cost=5, price=10, launch="2020-01-01"):
    return (pid, name, category, sub, brand, None if cost is None else money(cost), money(price), d(launch))


def ticket(tid, oid, cid="C1", channel=1, issue="Other", opened="2024-01-01", resolved=None, score=None, notes=None):
    score_dec = None if score is None else Decimal(str(score)).quantize(Decimal("0.1"))
    return (tid, oid, cid, channel, issue, d(opened), None if resolved is None else d(resolved), score_dec, notes)


def campaign(cid, channel, budget, start="2024-01-01", end=None, clicks=10, impressions=100, name="c"):
    return (cid, name, channel, money(budget), clicks, impressions, d(start), None if end is None else d(end))


def traffic(rid, day, channel, device="Desktop", sessions=10, bounce=None, duration=30):
    b = None if bounce is None else Decimal(str(bounce)).quantize(Decimal("0.0001"))
    return (rid, d(day), channel, device, "/", sessions, b, money(duration))


def model(spark, **tables) -> StarModel:
    """A star model over the given raw rows; ``channel_lookup`` defaults to
    the eight channels."""
    frames = {}
    tables.setdefault("channel_lookup", CHANNELS)
    for name, rows in tables.items():
        frames[name] = spark.createDataFrame(rows, EXPORTS[name])
    return StarModel(Exports.from_frames(spark, frames))
