"""JSON-lines feeds with a frozen schema and rescued data.

Each line is parsed once into ``map<string, variant>``, which keeps every key
with its JSON value and type. A field takes the value of the key with exactly
its name when the JSON type fits the field; otherwise the field is NULL and
the original JSON value goes to ``_rescued_data``, together with every key not
in the schema (keys differing only in case included). A line that is not a
JSON object gives all fields NULL and ``{"_corrupt_record": <line>}``.
Everything is a per-row expression, so it runs unchanged in batch and
streaming reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

# Frozen feed schemas: (field, type) in stored order.
REVIEW_FEED = (
    ("review_id", "string"), ("order_id", "bigint"), ("customer_id", "bigint"), ("product_id", "bigint"),
    ("product_variant_id", "bigint"), ("rating", "int"), ("review_title", "string"), ("review_text", "string"),
    ("review_language", "string"), ("review_sentiment", "string"), ("review_status", "string"),
    ("is_verified_purchase", "boolean"), ("helpful_votes", "int"), ("media_urls", "array<string>"),
    ("review_created_at", "timestamp"), ("review_updated_at", "timestamp"), ("source_system", "string"),
)
CATALOG_FEED = (
    ("catalog_record_id", "string"), ("product_id", "bigint"), ("product_variant_id", "bigint"),
    ("seller_id", "string"), ("seller_name", "string"), ("listing_title", "string"),
    ("listing_description", "string"), ("bullet_points", "array<string>"), ("color", "string"),
    ("size", "string"), ("material", "string"), ("warranty_months", "int"), ("country_of_origin", "string"),
    ("hsn_code", "string"), ("mrp", "double"), ("selling_price", "double"), ("available_stock", "int"),
    ("availability_status", "string"), ("tags", "array<string>"), ("image_urls", "array<string>"),
    ("seller_rating", "double"), ("catalog_updated_at", "timestamp"), ("source_file_date", "date"),
)
PRODUCT_EVENT_FEED = (
    ("event_id", "string"), ("product_id", "string"), ("event_type", "string"), ("event_ts", "timestamp"),
    ("new_price", "double"), ("stock_delta", "int"), ("warehouse_id", "string"), ("source_system", "string"),
)

FEEDS = {"reviews": REVIEW_FEED, "catalog": CATALOG_FEED, "product_events": PRODUCT_EVENT_FEED}

TEXT = "text"  # any value: a string as it is, all else as JSON

_MAP = "__json"


def _typed(raw: Column, kind: Column, dtype: str) -> Column:
    """The value of variant ``raw`` as ``dtype`` when its JSON type fits, else NULL."""
    if dtype == "string":
        return F.when(kind == "STRING", F.try_variant_get(raw, "$", "string"))
    if dtype == TEXT:
        return F.when(kind == "STRING", F.try_variant_get(raw, "$", "string")).when(kind != "VOID", F.to_json(raw))
    if dtype in ("bigint", "int"):
        return F.when(kind == "BIGINT", F.try_variant_get(raw, "$", dtype))
    if dtype == "double":
        return F.when((kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL"),
                      F.try_variant_get(raw, "$", "double"))
    if dtype == "boolean":
        return F.when(kind == "BOOLEAN", F.try_variant_get(raw, "$", "boolean"))
    if dtype == "timestamp":
        text = F.when(kind == "STRING", F.try_variant_get(raw, "$", "string"))
        return F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
    if dtype == "date":
        text = F.when(kind == "STRING", F.try_variant_get(raw, "$", "string"))
        return F.try_to_date(text, DATE_FORMAT)
    if dtype.startswith("array<"):
        return F.when(kind.startswith("ARRAY"), F.try_variant_get(raw, "$", dtype))
    raise ValueError(f"unsupported feed type {dtype}")


def parse_json_lines(lines: DataFrame, schema: Sequence[tuple[str, str]],
                     keep: Sequence[str] = ("source_file",)) -> DataFrame:
    """Typed rows with ``_rescued_data`` from non-empty JSON lines.

    ``keep`` lists input columns carried through (e.g. ``source_file``). The
    work is staged in projections (parse, then typed values and failure
    flags, then the rescued object) so every variant lookup runs once per row.
    """
    names = [n for n, _ in schema]
    parsed = lines.filter(F.col("line") != "").select(
        *keep, "line", F.from_json(F.col("line"), "map<string,variant>").alias(_MAP))
    m = F.col(_MAP)
    staged = []
    for i, (name, dtype) in enumerate(schema):
        raw = m[name]
        kind = F.schema_of_variant(raw)
        value = _typed(raw, kind, dtype)
        staged += [value.alias(f"__v{i}"), (raw.isNotNull() & (kind != "VOID") & value.isNull()).alias(f"__f{i}")]
    typed = parsed.select(*keep, "line", _MAP, *staged)
    failed = F.array_compact(F.array(*[F.when(F.col(f"__f{i}"), F.lit(n)) for i, n in enumerate(names)]))
    flagged = typed.select(*keep, "line", _MAP, *[F.col(f"__v{i}") for i in range(len(names))],
                           failed.alias("__failed"))
    rescued_map = F.map_filter(m, lambda k, v: ~k.isin(*names) | F.array_contains(F.col("__failed"), k))
    rescued = (F.when(m.isNull(), F.to_json(F.create_map(F.lit("_corrupt_record"), F.col("line"))))
               .when(F.size(rescued_map) > 0, F.to_json(rescued_map)))
    fields = [F.when(m.isNotNull(), F.col(f"__v{i}")).alias(n) for i, n in enumerate(names)]
    return flagged.select(*keep, *fields, rescued.alias("_rescued_data"))


def feed_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Lines of one feed's landing folder (``landing/<feed>/``)."""
    return lines.filter(F.col("source_file").startswith(f"landing/{feed}/"))


def parse_feed(lines: DataFrame, feed: str, keep: Sequence[str] = ("source_file",)) -> DataFrame:
    """Typed rows of a named feed with ``_rescued_data`` and ``_source_file``."""
    parsed = parse_json_lines(feed_lines(lines, feed), FEEDS[feed], keep)
    return parsed.withColumnRenamed("source_file", "_source_file")
