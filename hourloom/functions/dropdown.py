"""Task custom fields and the industry dropdown decoder.

A dropdown value arrives as raw JSON text whose shape varies.  It is parsed
to a VARIANT so JSON integers, decimals, strings, booleans and objects stay
distinguishable, and decoded with the first rule that holds:

1. an object with a non-empty string ``name`` gives that name;
2. an object whose ``id`` is a known option id gives that option's label;
3. a string equal to a known option id gives that option's label;
4. an integer (true = 1, false = 0) that is a valid zero-based position
   gives the label at that position;
5. anything else is 'Not Set'.

A repeated option id decodes to its later label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourloom.functions.text import _col
from hourloom.schemas import NOT_SET

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def first_field_value(custom_fields: Column | str, field_id: str) -> Column:
    """Raw JSON value of the first custom field with the given id (null if none)."""
    matches = F.filter(_col(custom_fields), lambda f: f["id"] == F.lit(field_id))
    return F.get(matches, 0)["value"]


def _label_for_id(options: Column, option_id: Column) -> Column:
    """Label of the last option whose id equals option_id, null if none."""
    hits = F.filter(F.reverse(options), lambda o: o["option_id"] == option_id)
    return F.get(hits, 0)["label"]


def _has_id(options: Column, option_id: Column) -> Column:
    return F.coalesce(F.exists(options, lambda o: o["option_id"] == option_id), F.lit(False))


def decode_dropdown(value_json: Column | str, options: Column) -> Column:
    """Decode a raw dropdown value, given as JSON text, against ``options``.

    ``options`` is an array of ``struct<option_id, label>`` in display order.
    """
    return decode_variant(F.try_parse_json(_col(value_json)), options)


def decode_variant(v: Column, options: Column) -> Column:
    """Decode a dropdown value that is already a VARIANT."""
    kind = F.schema_of_variant(v)
    is_object = kind.startswith("OBJECT")
    name_kind = F.schema_of_variant(F.try_variant_get(v, "$.name", "variant"))
    name = F.try_variant_get(v, "$.name", "string")
    obj_id = F.try_variant_get(v, "$.id", "string")
    text = F.try_variant_get(v, "$", "string")
    position = (
        F.when(kind == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), 1).otherwise(0))
        .when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))
    )
    in_range = (position >= 0) & (position < F.size(options))
    label = (
        F.when(is_object & (name_kind == "STRING") & (name != ""), name)
        .when(is_object & _has_id(options, obj_id), _label_for_id(options, obj_id))
        .when((kind == "STRING") & _has_id(options, text), _label_for_id(options, text))
        .when(position.isNotNull() & in_range, F.get(options, position.cast("int"))["label"])
    )
    return F.coalesce(label, F.lit(NOT_SET))
