"""Column -> Column helpers, all built from Spark's own expressions."""

from starload.functions.contacts import CONTACT_COLUMNS, is_record_line, with_contact_fields
from starload.functions.convert import (
    MAX_EPOCH_SECOND,
    amount,
    amount_float32,
    body_text,
    cutoff_at_offset,
    decode_utf8,
    epoch_in_range,
    epoch_to_instant,
    epoch_to_text,
    has_bom,
    instant,
    to_float32,
    valid_utf8,
)
from starload.functions.text import (
    after_first,
    before_last,
    category_of,
    email_domain,
    email_key,
    first_name_of,
    last_name_of,
    normalized_path,
    object_key,
    strip_space,
    subcategory_of,
    unwrap_csv_quotes,
)

__all__ = [
    "MAX_EPOCH_SECOND",
    "after_first",
    "amount",
    "amount_float32",
    "before_last",
    "body_text",
    "category_of",
    "CONTACT_COLUMNS",
    "decode_utf8",
    "email_domain",
    "email_key",
    "epoch_in_range",
    "epoch_to_instant",
    "epoch_to_text",
    "first_name_of",
    "has_bom",
    "instant",
    "is_record_line",
    "last_name_of",
    "normalized_path",
    "object_key",
    "strip_space",
    "subcategory_of",
    "to_float32",
    "unwrap_csv_quotes",
    "valid_utf8",
    "with_contact_fields",
]
