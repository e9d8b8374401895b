"""Column expressions for packed purchase records.

A packed record is one string such as ``sku-1,2026-01-05 08:00:00,12.50|sku-2,a7,3``:
items joined by ``|``, each item ``product,ts,amount``. Every function here takes and
returns :class:`~pyspark.sql.Column` objects, so the same rules run on exploded item
rows and inside higher-order functions (``transform``, ``filter``, ``aggregate``) that
work on a whole record without a shuffle. Nothing leaves the JVM.

Splitting follows the JVM ``String.split`` rules, which packed-record producers and
consumers on the JVM share: trailing empty pieces are dropped and a string made only of
separators has no pieces, while an empty string is one empty piece. Nothing is trimmed
or case-folded.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEM_SEP = "|"
FIELD_SEP = ","

# Text that reads as a double: white space around it, an optional sign, then digits with
# an optional point and exponent, or the words NaN / Infinity (the JVM spelling).
AMOUNT_PATTERN = (
    r"\A[\x00-\x20]*[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*\z"
)

# Reasons a bad item is rejected, checked in this order.
EMPTY_ITEM = "empty_item"
MISSING_FIELD = "missing_field"
BAD_AMOUNT = "bad_amount"
VALID = "valid"


def _empty_string_array() -> Column:
    return F.array().cast("array<string>")


def split_pieces(text: Column, sep: str) -> Column:
    """Split ``text`` at every ``sep`` like the JVM does.

    ``"a|b||"`` gives ``[a, b]``, ``"|a"`` gives ``["", a]``, ``"|"`` gives ``[]``,
    ``""`` gives ``[""]`` and NULL gives ``[]``.
    """
    trimmed = F.rtrim(text, F.lit(sep))
    only_separators = (trimmed == F.lit("")) & (text != F.lit(""))
    return (
        F.when(text.isNull() | only_separators, _empty_string_array())
        .otherwise(F.split(trimmed, re.escape(sep), -1))
    )


def items_of(line: Column) -> Column:
    """Array of the raw item texts of a packed record, in line order."""
    return split_pieces(line, ITEM_SEP)


def fields_of(item: Column) -> Column:
    """Array of the comma-separated fields of one item (trailing empty fields dropped).

    An item made only of commas yields ``[""]`` rather than ``[]``; both have fewer
    than three fields, so validity and the reason are the same either way.
    """
    return F.split(F.rtrim(item, F.lit(FIELD_SEP)), re.escape(FIELD_SEP), -1)


def product_of(item: Column) -> Column:
    """First field of an item: the text before the first comma ('' when it starts with one)."""
    return F.substring_index(item, FIELD_SEP, 1)


def ts_of(item: Column) -> Column:
    """Second field of an item, the time text, or NULL when missing."""
    return F.get(fields_of(item), 1)


def amount_text_of(item: Column) -> Column:
    """Third field of an item, the raw amount text, or NULL when missing."""
    return F.get(fields_of(item), 2)


def amount_readable(text: Column) -> Column:
    """True when the amount text reads as a double (see :data:`AMOUNT_PATTERN`)."""
    return F.coalesce(text.rlike(AMOUNT_PATTERN), F.lit(False))


def amount_of(item: Column) -> Column:
    """The item's amount as a double, NULL unless the amount text is readable."""
    return amount_from_fields(fields_of(item))


def amount_from_fields(fields: Column) -> Column:
    """The amount of an item given its fields (:func:`fields_of`), or NULL."""
    text = F.get(fields, 2)
    return F.when(amount_readable(text), text.try_cast("double"))


def item_reason(item: Column) -> Column:
    """Why an item is bad, or NULL for a valid item.

    ``empty_item`` for '', else ``missing_field`` for fewer than three fields, else
    ``bad_amount`` when the third field does not read as a double.
    """
    return reason_from_fields(item, fields_of(item))


def reason_from_fields(item: Column, fields: Column) -> Column:
    """As :func:`item_reason`, for an item whose fields are at hand."""
    return (
        F.when(item == F.lit(""), F.lit(EMPTY_ITEM))
        .when(F.size(fields) < 3, F.lit(MISSING_FIELD))
        .when(~amount_readable(F.get(fields, 2)), F.lit(BAD_AMOUNT))
    )


def item_outcome(item: Column) -> Column:
    """``valid`` for a valid item, else its rejection reason."""
    return F.coalesce(item_reason(item), F.lit(VALID))


def item_is_valid(item: Column) -> Column:
    """True when the item has at least three fields and a readable amount."""
    return fields_valid(fields_of(item))


def valid_amounts(items: Column) -> Column:
    """For an array of items: each item's amount when it is valid, else NULL.

    Each item's fields are split once; NaN amounts stay NaN, so a NULL marks exactly the
    bad items.
    """
    fields = F.transform(items, fields_of)
    return F.transform(
        fields,
        lambda f: F.when((F.size(f) >= 3) & amount_readable(F.get(f, 2)), F.get(f, 2).try_cast("double")),
    )


def count_present(values: Column) -> Column:
    """Number of non-NULL elements of an array."""
    return F.size(F.filter(values, lambda x: x.isNotNull()))


def sum_present(values: Column) -> Column:
    """Sum of the non-NULL elements of an array of doubles, left to right (0 when none)."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def fields_valid(fields: Column) -> Column:
    """True when an item's fields make it valid: three or more, the third readable."""
    return (F.size(fields) >= 3) & amount_readable(F.get(fields, 2))


def _fail_naming(item: Column) -> Column:
    return F.raise_error(F.concat(F.lit("bad packed item: '"), F.coalesce(item, F.lit("NULL")), F.lit("'")))


def require_valid(item: Column) -> Column:
    """A true-valued column that fails the query, naming the item, when it is not valid."""
    return F.when(item_is_valid(item), F.lit(True)).otherwise(_fail_naming(item))


def require_fields_valid(item: Column, fields: Column) -> Column:
    """As :func:`require_valid`, for an item whose fields (:func:`fields_of`) are at hand."""
    return F.when(fields_valid(fields), F.lit(True)).otherwise(_fail_naming(item))


def nan_aware_min(x: Column) -> Column:
    """Least value where any NaN makes the result NaN (Spark's own ``min`` skips NaN,
    since NaN sorts above every number; ``max`` already returns it)."""
    return F.when(F.isnan(F.max(x)), F.lit(float("nan"))).otherwise(F.min(x))
