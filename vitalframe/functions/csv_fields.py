"""SQL expressions for strictly parsing a CSV line into fields.

Spark's CSV reader repairs bad quoting, skips blank lines and parses numbers leniently, so it
cannot report which lines are malformed. These expressions make that possible.
"""

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers prevent backtracking, so malformed input is checked in linear time.
_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'


def full_match(text: str, pattern: str) -> str:
    """Check whether all of ``text`` matches the regular expression."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def split_fields(line: str) -> str:
    """Split a line into fields, keeping their quotes. Return null if the quoting is malformed."""
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {full_match(line, f"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+")}
                 THEN regexp_extract_all(',' || {line}, r',({_FIELD_PATTERN})')
        END"""


def unquote(field: str) -> str:
    """Strip the enclosing quotes from a ``split_fields`` field and unescape its inner quotes."""
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""
