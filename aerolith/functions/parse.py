"""Lenient parsers: bad input becomes NULL, never an error (ANSI mode stays on)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits with an optional fraction (or a bare
# fraction). Exponents, thousands separators, NaN and infinities are not numbers here.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Wall-clock minute as the archive service writes it, e.g. 2026-08-24T17:00.
LOCAL_MINUTE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"
LOCAL_MINUTE_PATTERN = "yyyy-MM-dd'T'HH:mm"

# A whole date and time of day, with or without an offset.
ISO_INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_object(text: Column, schema: T.StructType) -> Column:
    """Text that is one JSON object as a struct; any other text is NULL.

    The parser stops after the first value it finds, so the text is read from inside a wrapper,
    which anything that follows the object breaks. The wrapper is referred to once, as the
    optimizer would parse again for each reference.
    """
    wrapper = T.StructType().add("v", T.ArrayType(schema)).add("end", T.BooleanType())
    parsed = F.from_json(F.concat(F.lit('{"v":['), text, F.lit('],"end":true}')), wrapper)
    whole = F.filter(F.array(parsed), lambda p: p["end"] & (F.size(p["v"]) == 1))
    return F.get(F.get(whole, F.lit(0))["v"], F.lit(0))


def json_elements(text: Column) -> Column:
    """Text that is one JSON array as an array of its elements' texts; any other text is NULL."""
    parsed = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":true}')), "v array<string>, end boolean")
    return F.get(F.filter(F.array(parsed), lambda p: p["end"]), F.lit(0))["v"]


def json_text(value: Column) -> Column:
    """A variant that holds a JSON string as text; any other type is NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_number(value: Column, name: str, text: Column) -> Column:
    """The double parsed from field ``name`` of ``text``; NULL if the field held a string.

    The parser itself refuses all strings but "NaN" and the infinities, so only those values
    need a look at the text.
    """
    special = F.isnan(value) | (F.abs(value) == float("inf"))
    return F.when(~(special & text.rlike(f'"{name}"\\s*:\\s*"')), value)


def decimal_text(col: Column | str) -> Column:
    """Text of a decimal number (after trimming) as a double; anything else is NULL."""
    t = F.trim(_c(col))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def is_unparseable_number(col: Column | str) -> Column:
    """True for non-NULL text that ``decimal_text`` rejects (NaN included)."""
    c = _c(col)
    return c.isNotNull() & ~F.trim(c).rlike(DECIMAL_TEXT)


def local_minute(col: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm`` as a zone-less local timestamp; invalid text is NULL."""
    c = _c(col)
    return F.when(
        c.rlike(LOCAL_MINUTE_TEXT),
        F.try_to_timestamp(c, F.lit(LOCAL_MINUTE_PATTERN)).cast("timestamp_ntz"),
    )


def iso_instant(col: Column | str) -> Column:
    """ISO-8601 date and time honouring its offset (none: read as UTC) as an instant.

    Text without a whole date and a time of day is NULL; a bare cast would read ``10:00`` as
    today and ``2026`` as New Year.
    """
    c = _c(col)
    return F.when(c.rlike(ISO_INSTANT_TEXT), c.try_cast("timestamp"))


def minute_or_iso_instant(col: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm`` read as UTC, else an ISO-8601 instant, else NULL."""
    c = _c(col)
    as_minute = F.when(c.rlike(LOCAL_MINUTE_TEXT), F.concat(c, F.lit(":00Z")).try_cast("timestamp"))
    return F.coalesce(as_minute, iso_instant(c))


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; other values pass."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def truncate_to_int(col: Column | str) -> Column:
    """Double to int by truncation toward zero, NaN to NULL."""
    return F.when(~F.isnan(_c(col)), _c(col).cast("double").try_cast("int"))
