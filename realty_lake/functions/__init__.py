"""Column expressions used across the lake: cleaning rules, path dates and typed values."""

from realty_lake.functions.cleaning import (
    WHITE_SPACE,
    extract_state,
    flatten_address,
    has_outer_space,
    normalize_phone,
    state_or_null,
    strip_name_title,
)
from realty_lake.functions.paths import (
    STAMP_FORMAT,
    batch_date,
    batch_stamp,
    format_stamp,
    path_segment_date,
    path_segment_date_text,
    seconds_between,
    stamp_date,
    stamp_time,
)
from realty_lake.functions.values import (
    ascii_digits,
    cpf_is_valid,
    digit_shape,
    parse_rate,
    parse_value,
    person_id,
    phone_number,
)

__all__ = [
    "WHITE_SPACE",
    "STAMP_FORMAT",
    "ascii_digits",
    "batch_date",
    "batch_stamp",
    "cpf_is_valid",
    "digit_shape",
    "extract_state",
    "flatten_address",
    "format_stamp",
    "has_outer_space",
    "normalize_phone",
    "parse_rate",
    "parse_value",
    "path_segment_date",
    "path_segment_date_text",
    "person_id",
    "phone_number",
    "seconds_between",
    "stamp_date",
    "stamp_time",
    "state_or_null",
    "strip_name_title",
]
