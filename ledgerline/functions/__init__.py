"""Column functions: cleaners, recoders and status helpers (all built-in Spark expressions)."""

from ledgerline.functions.rules import (
    COMPANY_TYPES,
    COUNTRY_ALIASES,
    EXCLUDED_CLIENT_IDS,
    INDIVIDUAL_TYPE,
    PROPERTY_OVERRIDE_IDS,
    PROPERTY_TYPE_RECODES,
    PROPERTY_TYPES,
    canonical_country,
    classify,
    in_names,
    recode,
    recode_property_type,
)
from ledgerline.functions.status import is_failed, is_ok, latest_result_key, latest_result_order, status_text
from ledgerline.functions.text import (
    CONTROL_CHARS_PATTERN,
    MISSING_TOKENS,
    WHITESPACE,
    clean_columns,
    concat_text,
    count_control_chars,
    date_text,
    first_non_blank,
    has_control_chars,
    id_key,
    if_null,
    is_blank,
    is_blank_ws,
    match_key,
    missing_to_empty,
    null_tokens,
    parse_mixed_date,
    strip_control_chars,
    to_text,
    trim_or_missing,
    trim_unicode,
    trim_ws,
)

__all__ = [
    "COMPANY_TYPES",
    "CONTROL_CHARS_PATTERN",
    "COUNTRY_ALIASES",
    "EXCLUDED_CLIENT_IDS",
    "INDIVIDUAL_TYPE",
    "MISSING_TOKENS",
    "PROPERTY_OVERRIDE_IDS",
    "PROPERTY_TYPES",
    "PROPERTY_TYPE_RECODES",
    "WHITESPACE",
    "canonical_country",
    "classify",
    "clean_columns",
    "concat_text",
    "count_control_chars",
    "date_text",
    "first_non_blank",
    "has_control_chars",
    "id_key",
    "if_null",
    "in_names",
    "is_blank",
    "is_blank_ws",
    "is_failed",
    "is_ok",
    "latest_result_key",
    "latest_result_order",
    "match_key",
    "missing_to_empty",
    "null_tokens",
    "parse_mixed_date",
    "recode",
    "recode_property_type",
    "status_text",
    "strip_control_chars",
    "to_text",
    "trim_or_missing",
    "trim_unicode",
    "trim_ws",
]
