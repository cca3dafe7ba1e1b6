"""Column expressions used by the operators."""

from closurepay.functions.money import capped_amount, guarded_ratio
from closurepay.functions.parsing import (
    blank_to_null,
    closure_timestamp,
    epoch_millis_to_utc_date,
    import_timestamp,
    is_bad_closure_timestamp,
    is_bad_int,
    null_if_text,
    null_if_zero,
    strict_int,
    trim_spaces,
)

__all__ = [
    "blank_to_null",
    "capped_amount",
    "closure_timestamp",
    "epoch_millis_to_utc_date",
    "guarded_ratio",
    "import_timestamp",
    "is_bad_closure_timestamp",
    "is_bad_int",
    "null_if_text",
    "null_if_zero",
    "strict_int",
    "trim_spaces",
]
