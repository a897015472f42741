"""Column expressions: hash text, fingerprints and name cleaning."""

from tidemark.functions.fingerprint import (
    attr_fingerprint,
    fingerprint,
    hash_text,
    key_fingerprint,
    number_text,
    timestamp_text,
    value_text,
)
from tidemark.functions.names import clean_name, display_name, has_reference

__all__ = [
    "attr_fingerprint",
    "clean_name",
    "display_name",
    "fingerprint",
    "has_reference",
    "hash_text",
    "key_fingerprint",
    "number_text",
    "timestamp_text",
    "value_text",
]
