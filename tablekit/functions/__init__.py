"""Column expressions shared by the operators: packed-record parsing and number guards."""

from tablekit.functions.numbers import number_or_null, reads_as_number
from tablekit.functions.packed import (
    amount_of,
    amount_readable,
    amount_text_of,
    fields_of,
    item_is_valid,
    item_outcome,
    item_reason,
    items_of,
    nan_aware_min,
    product_of,
    require_valid,
    split_pieces,
    ts_of,
)

__all__ = [
    "amount_of",
    "amount_readable",
    "amount_text_of",
    "fields_of",
    "item_is_valid",
    "item_outcome",
    "item_reason",
    "items_of",
    "nan_aware_min",
    "number_or_null",
    "product_of",
    "reads_as_number",
    "require_valid",
    "split_pieces",
    "ts_of",
]
