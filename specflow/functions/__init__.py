"""Column builders: parsing, grouping keys and response-body predicates."""

from specflow.functions.json_body import (array_length, body_kind, body_records, is_json_array,
                                          is_json_null, is_usable)
from specflow.functions.keys import folded_model_key, make_key, model_key, type_key
from specflow.functions.parse import (INT_RE, NUM_RE, is_blank, is_present, parse_int_text,
                                      parse_quantity, text_before)

__all__ = [
    "INT_RE", "NUM_RE", "array_length", "body_kind", "body_records", "folded_model_key",
    "is_blank", "is_json_array", "is_json_null", "is_present", "is_usable", "make_key",
    "model_key", "parse_int_text", "parse_quantity", "text_before", "type_key",
]
