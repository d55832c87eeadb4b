"""Builders of small shop tables for tests: nested events, order documents
and an experiments row, written as Parquet to a temporary folder.

All names, phones and ids produced here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

from splitlens.sources.events import EVENT_SCHEMA
from splitlens.sources.orders import PULL_SCHEMA, VERSION_SCHEMA

UTC = dt.timezone.utc
PROPERTY = "ab_variant"
CONTROL, TREATMENT = "A", "B"


def micros(ts: str) -> int:
    """Epoch microseconds of a 'YYYY-MM-DD HH:MM[:SS]' UTC text."""
    fmt = "%Y-%m-%d %H:%M:%S" if ts.count(":") == 2 else "%Y-%m-%d %H:%M"
    t = dt.datetime.strptime(ts, fmt).replace(tzinfo=UTC)
    return int(t.timestamp()) * 1_000_000 + t.microsecond


def event(user, name, ts, group=None, txn=None, revenue=None, shard=None, city="Kyiv", device="mobile",
          source="google", medium="cpc", session_number=1, page=None, extra_props=None):
    """One web_events row as a tuple in schema order."""
    props = []
    if group is not None:
        props.append((PROPERTY, (group, None)))
    props.extend(extra_props or [])
    params = [("ga_session_number", (None, session_number))]
    if page is not None:
        params.append(("page_location", (page, None)))
    eco = (txn, revenue) if name in ("purchase", "add_to_cart") or txn is not None else None
    t = micros(ts)
    date = shard or dt.datetime.fromtimestamp(t / 1e6, tz=dt.timezone(dt.timedelta(hours=3))).date()
    if isinstance(date, str):
        date = dt.date.fromisoformat(date)
    return (date, t, name, user, props, params, eco, (device,), (city,), ((source, medium),))


def order_doc(oid, site, status, created, total, margin, expenses, carrier=None, phone=None, name="Test Buyer"):
    doc = {
        "id": oid,
        "source_uuid": site,
        "status": {"name": status},
        "created_at": created,
        "grand_total": total,
        "margin_sum": margin,
        "expenses_sum": expenses,
        "buyer": {"full_name": name, "phone": phone, "orders_count": 1},
        "payments": [{"fiscal_result": {"payment_name": "card"}}],
    }
    if carrier is not None:
        doc["shipping"] = {"delivery_service": {"source_name": carrier}}
    return json.dumps(doc, ensure_ascii=False)


def version(raw, loaded: str):
    t = dt.datetime.strptime(loaded, "%Y-%m-%d %H:%M").replace(tzinfo=UTC)
    return (raw, t, t.date())


def experiment_row(start="2026-04-01", end="2026-04-07", key="banner", prop=PROPERTY, control=CONTROL,
                   treatment=TREATMENT):
    return (key, prop, control, treatment, dt.date.fromisoformat(start), dt.date.fromisoformat(end),
            "Europe/Kyiv", 0.5, 0.05, "made-up test")


EXPERIMENT_DDL = (
    "experiment_key string, property_key string, control_group string, treatment_group string, "
    "start_date date, end_date date, time_zone string, control_share double, alpha double, description string"
)


def write_shop(spark: SparkSession, folder: str, events, versions, pull=(), experiments=None) -> str:
    """Write the four tables under ``folder`` and return it."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(list(events), EVENT_SCHEMA).write.mode("overwrite").parquet(f"{folder}/web_events.parquet")
    spark.createDataFrame(list(versions), VERSION_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/crm_order_versions.parquet"
    )
    spark.createDataFrame(list(pull), PULL_SCHEMA).write.mode("overwrite").parquet(f"{folder}/crm_daily_pull.parquet")
    spark.createDataFrame(experiments or [experiment_row()], EXPERIMENT_DDL).write.mode("overwrite").parquet(
        f"{folder}/experiments.parquet"
    )
    return folder
