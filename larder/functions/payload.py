"""Reading the JSON payload of a click-log row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The payload is read as the first element of a list that ends with a marker. Any text around the payload
# then makes the list invalid, longer, or end before the marker.
_FIELDS = ("event", "recipe_id")
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _raw(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_json(col: Column | str) -> Column:
    """The text as a variant if it is exactly one valid JSON value, else NULL."""
    listed = F.try_parse_json(F.concat(F.lit("["), _raw(col), F.lit(',"end"]')))
    items = F.try_variant_get(listed, "$", "array<variant>")
    whole = (F.size(items) == 2) & (F.try_variant_get(listed, "$[1]", "string") == "end")
    return F.when(whole, F.get(items, F.lit(0)))


def parse_payload(col: Column | str, *more: str) -> Column:
    """The payload's ``event``, ``recipe_id`` and ``more`` fields as variants (one parse per payload).

    Select this into its own column before reading fields from it with :func:`payload_columns`:
    Spark then parses each payload once instead of once per field.
    """
    fields = ", ".join(f"{name} variant" for name in (*_FIELDS, *more))
    return F.from_json(F.concat(F.lit("["), _raw(col), F.lit(',{"end":true}]')), f"array<struct<{fields}, end boolean>>", _STRICT)


def payload_columns(parsed: Column) -> tuple[Column, Column, Column]:
    """``event_type``, ``recipe_id`` and ``readable`` from :func:`parse_payload`.

    * ``event_type`` / ``recipe_id``: the fields of a JSON object as text (a JSON number as its
      digits, a nested value as its JSON text); NULL when absent, JSON null, or when the payload
      is not a complete JSON object.
    * ``readable``: the payload is a JSON object whose ``event`` field is a JSON string.
    """
    whole = F.coalesce((F.size(parsed) == 2) & F.get(parsed, F.lit(1))["end"], F.lit(False))
    payload = F.get(parsed, F.lit(0))
    event = payload["event"]
    readable = whole & F.coalesce(F.schema_of_variant(event) == F.lit("STRING"), F.lit(False))
    return (
        F.when(whole, event.cast("string")).alias("event_type"),
        F.when(whole, payload["recipe_id"].cast("string")).alias("recipe_id"),
        readable.alias("readable"),
    )


def payload_fields(col: Column | str) -> Column:
    """``struct<event_type, recipe_id, readable>`` of a payload, as a single expression.

    Convenient for small inputs; on large tables prefer :func:`parse_payload` followed by
    :func:`payload_columns` in a second projection, which parses each payload once.
    """
    return F.struct(*payload_columns(parse_payload(col)))


def unreadable_reason(col: Column | str) -> Column:
    """Why a payload cannot be read, or NULL when it can.

    ``null``; ``empty`` (blank text); ``invalid_json``; ``not_object`` (valid JSON of another
    kind); ``no_event`` (an object without a string ``event`` field). Meant for the rows that
    :func:`payload_fields` marks unreadable, as it parses the payload a second time.
    """
    raw = _raw(col)
    v = strict_json(raw)
    is_object = F.startswith(F.schema_of_variant(v), F.lit("OBJECT<"))
    event_kind = F.schema_of_variant(F.try_variant_get(v, "$.event", "variant"))
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(F.regexp_like(raw, F.lit(r"^\s*$")), F.lit("empty"))
        .when(v.isNull(), F.lit("invalid_json"))
        .when(~is_object, F.lit("not_object"))
        .when(~F.coalesce(event_kind == F.lit("STRING"), F.lit(False)), F.lit("no_event"))
    )
