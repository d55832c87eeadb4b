"""CRM order documents: readers of the version store and of fetch batches,
and the typed fields parsed from each JSON document.

Each document is parsed once into a VARIANT and every field is taken from
it; a document that is not valid JSON gives NULL fields. Numbers keep the text
they were written with: ``1.50`` read as text is ``1.50``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitlens.functions.columns import parse_iso_utc, to_wall_clock

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("raw_content", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("sync_date", T.DateType()),
    ]
)

PULL_SCHEMA = T.StructType(
    [
        T.StructField("pulled_at", T.TimestampType()),
        T.StructField("raw_content", T.StringType()),
    ]
)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Stored order versions: raw_content, updated_at, sync_date."""
    return spark.read.schema(VERSION_SCHEMA).parquet(path).select(*VERSION_SCHEMA.names)


def read_pull(spark: SparkSession, path: str) -> DataFrame:
    """A CRM fetch batch: pulled_at, raw_content."""
    return spark.read.schema(PULL_SCHEMA).parquet(path).select(*PULL_SCHEMA.names)


_END = "~end~"
_NUMBER = r"^[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?$"

# A number that a parser would write differently: with an exponent, or a fraction that ends in 0.
_REWRITTEN_NUMBER = r"[0-9](?:[eE][-+]?[0-9]+|[.][0-9]*0)\s*(?:[,\]}]|$)|-0\s*(?:[,\]}]|$)"
# From the end of the last match: whatever is no number, strings as a whole, then one JSON number.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?+(?:[eE][-+]?+[0-9]++)?+)(?=\s*+(?:[,\]}]|$))"
)


def document(raw: Column | str = "raw_content") -> Column:
    """The parsed document, NULL when the text is not one complete JSON value.

    The parser stops after the first value and ignores what follows, so the text is
    parsed as the first element of an array whose second element must come next.
    Documents with numbers that parsing would rewrite have their numbers quoted first.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    exact = F.when(c.rlike(_REWRITTEN_NUMBER), F.regexp_replace(c, _NEXT_NUMBER, '$1"$2"')).otherwise(c)
    parsed = F.try_parse_json(F.concat(F.lit("["), exact, F.lit(f',"{_END}"]')))
    complete = lambda p: F.when(F.try_variant_get(p, "$[1]", "string") == _END, F.try_variant_get(p, "$[0]", "variant"))
    return F.transform(F.array(parsed), complete)[0]


def with_document(versions: DataFrame) -> DataFrame:
    """``versions`` with each row's parsed document as ``document``.

    The column is generated, not projected: Spark copies a projected expression into
    every filter and field that uses it, and would parse the text again for each.
    """
    return versions.select("*", F.explode_outer(F.array(document("raw_content"))).alias("document"))


def is_object_document(doc: Column) -> Column:
    """True when the parsed document is one JSON object."""
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def json_text(doc: Column, path: str) -> Column:
    """A scalar at ``path`` as text; NULL if missing, JSON null, object or array."""
    text = F.try_variant_get(doc, path, "string")
    nested = text.startswith("{") | text.startswith("[")
    kind = F.schema_of_variant(F.try_variant_get(doc, path, "variant"))
    is_container = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    return F.when(nested & is_container, F.lit(None).cast("string")).otherwise(text)


def json_double(doc: Column, path: str) -> Column:
    """A number or numeric string at ``path`` as double, else NULL."""
    text = F.trim(F.try_variant_get(doc, path, "string"))
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def json_integer(doc: Column, path: str) -> Column:
    """An integer or integer string at ``path`` as bigint, else NULL."""
    text = F.try_variant_get(doc, path, "string")
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def json_created_at(doc: Column) -> Column:
    """$.created_at as a UTC instant; NULL unless ISO text with a literal Z."""
    text = F.try_variant_get(doc, "$.created_at", "string")
    kind = F.schema_of_variant(F.try_variant_get(doc, "$.created_at", "variant"))
    return F.when(kind == F.lit("STRING"), parse_iso_utc(text))


def order_fields(doc: Column, tz: str) -> dict[str, Column]:
    """The typed order columns read by the reports, keyed by output name."""
    created = json_created_at(doc)
    return {
        "crm_order_id": json_text(doc, "$.id"),
        "site_order_id": json_text(doc, "$.source_uuid"),
        "order_status": json_text(doc, "$.status.name"),
        "created_at": to_wall_clock(created, tz),
        "revenue": json_double(doc, "$.grand_total"),
        "profit_margin": json_double(doc, "$.margin_sum"),
        "shipping_costs": json_double(doc, "$.expenses_sum"),
        "payment_name": json_text(doc, "$.payments[0].fiscal_result.payment_name"),
        "delivery_service": json_text(doc, "$.shipping.delivery_service.source_name"),
        "buyer_lifetime_orders": json_integer(doc, "$.buyer.orders_count"),
        "customer_name": json_text(doc, "$.buyer.full_name"),
        "phone": json_text(doc, "$.buyer.phone"),
    }
