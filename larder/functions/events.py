"""Fields of the click stream's JSON ``event_details`` column.

The text is parsed into a VARIANT with ``try_parse_json`` (null for null or
invalid JSON) and fields are read with typed ``try_variant_get``; a JSON number
read as text gives its digits, so ``123`` and ``"123"`` agree.  A repeated key
keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Event names the site emits.
KNOWN_EVENTS = ("search", "view_recipe", "add_to_cart", "rate_recipe", "login", "checkout")


def details_variant(col: str = "event_details") -> Column:
    """The parsed JSON; null unless the whole text is one valid JSON value.

    The parser stops after the first value and ignores what follows.  So the text is
    parsed as the first element of an array whose second one is the text's own hash:
    only if nothing else stands in the text does the hash come second.
    """
    text = F.col(col)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))
    whole = F.try_variant_get(pair, "$[1]", "long") == F.xxhash64(text)
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def field_text(variant: Column, name: str) -> Column:
    """JSON field as text (numbers as their digits); null when absent."""
    return F.try_variant_get(variant, f"$.{name}", "string")


def field_is_text(variant: Column, name: str) -> Column:
    """True when the JSON field exists and holds a string."""
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{name}", "variant")) == "STRING"


def with_event_fields(events: DataFrame, *, query: bool = False) -> DataFrame:
    """Add ``valid_json``, ``event``, ``recipe_id`` (and ``search_query``),
    plus ``event_date``."""
    # Fields of a generated row: a later filter on them can't be pushed below it, where
    # it would parse every text once more.
    events = events.select("*", F.explode(F.array(details_variant())).alias("_details"))
    v = F.col("_details")
    cols = {
        "valid_json": v.isNotNull(),
        "event": field_text(v, "event"),
        "recipe_id": field_text(v, "recipe_id"),
        "event_date": F.to_date("event_timestamp"),
    }
    if query:
        cols["search_query"] = field_text(v, "query")
        cols["query_is_text"] = field_is_text(v, "query")
    return events.withColumns(cols).drop("_details")


# Timestamps are zone-less wall-clock values; every expression below stays on
# TIMESTAMP_NTZ so results do not depend on the session time zone (a cast to a
# zoned timestamp would lose or gain an hour across daylight-saving changes).
def _c(ts: "str | Column") -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def epoch_micros(ts: "str | Column") -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp, built
    from its wall-clock fields so no time zone is ever consulted."""
    c = _c(ts)
    whole = F.unix_date(F.to_date(c)).cast("long") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
    return whole * 1_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")


def epoch_seconds(ts: "str | Column") -> Column:
    """Whole seconds since the epoch, truncated (so 0.9 s to 1.1 s differ by 1)."""
    return F.floor(epoch_micros(ts) / 1_000_000)


def hour_start(ts: "str | Column") -> Column:
    """The timestamp truncated to its clock hour, as TIMESTAMP_NTZ."""
    c = _c(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def week_start(ts: "str | Column") -> Column:
    """Monday of the ISO week."""
    d = F.to_date(_c(ts))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)
