"""String helpers: white space, model suffixes, masking and wildcards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Go's strings.TrimSpace removes all Unicode white space, not only blanks.
_WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing white space of every kind."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def blank(c: Column) -> Column:
    """True for null, empty or all-white-space text."""
    return c.isNull() | (trim_ws(c) == "")


def or_unknown(c: Column) -> Column:
    """Trimmed text, with blank becoming 'unknown'."""
    return trim_ws(stored_or_unknown(c))


def stored_or_unknown(c: Column) -> Column:
    """The text as it is stored, with blank becoming 'unknown'."""
    return F.when(c.isNull() | (trim_ws(c) == ""), F.lit("unknown")).otherwise(c)


def base_model(model: Column) -> Column:
    """Model name without a trailing '(...)' suffix such as '(high)' or '(8192)'."""
    return F.regexp_replace(model, r"\([^()]*\)$", "")


def model_suffix(model: Column) -> Column:
    """The text inside a trailing '(...)', or null."""
    s = F.regexp_extract(model, r"\(([^()]*)\)$", 1)
    return F.when(model.rlike(r"\([^()]*\)$"), s)


def byte_len(c: Column) -> Column:
    return F.octet_length(c)


def bytes_text(part: Column) -> Column:
    """UTF-8 bytes as text; what is left of a character that was cut in two becomes U+FFFD."""
    return F.make_valid_utf8(part.cast("string"))


def _bytes_head(c: Column, n: int | Column) -> Column:
    return bytes_text(F.substring(F.encode(c, "UTF-8"), 1, n))


def _bytes_tail(c: Column, n: int | Column) -> Column:
    return bytes_text(F.substring(F.encode(c, "UTF-8"), -n, n))


def mask_stored_key(key: Column) -> Column:
    """Mask a client key for storage: over 8 bytes keep 4 + '****' + 4; 1-8 bytes '****'."""
    n = byte_len(key)
    return (
        F.when(key.isNull(), None)
        .when(n == 0, F.lit(""))
        .when(n <= 8, F.lit("****"))
        .otherwise(F.concat(_bytes_head(key, 4), F.lit("****"), _bytes_tail(key, 4)))
    )


def mask_secret(value: Column) -> Column:
    """Mask a secret in logs: >8 bytes keep 4 each side, 5-8 keep 2, 3-4 keep 1, else as is."""
    n = byte_len(value)
    keep = F.when(n > 8, 4).when(n > 4, 2).when(n > 2, 1)
    return F.when(
        keep.isNotNull(),
        F.concat(_bytes_head(value, keep), F.lit("..."), _bytes_tail(value, keep)),
    ).otherwise(value)


def is_masked_change(value: Column) -> Column:
    """True when mask_secret changes the value (more than 2 bytes)."""
    return byte_len(value) > 2


def wildcard_regex(pattern: str) -> str:
    """Anchored Java regex for a '*' wildcard pattern; every other character is literal."""
    import re

    return "^" + ".*".join(re.escape(part) for part in pattern.split("*")) + "$"


def has_control_char(c: Column) -> Column:
    return c.rlike(r"[\x{0000}-\x{001F}\x{007F}]")


def whole_json(text: Column) -> Column:
    """The text parsed as one JSON value; null when it is broken or when anything follows the value.

    The parser stops after the first value.  Text that completes both a list
    and an object can hold nothing but one value.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_list.isNotNull() & in_object.isNotNull(), F.try_parse_json(text))
