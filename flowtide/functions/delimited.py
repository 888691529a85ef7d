"""Strict parsing of delimited text lines.

Spark's CSV reader tolerates unescaped quotes, trims numbers and accepts signs and non-ASCII digits.
Such lines indicate a corrupt export, so these expressions return null for malformed input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+),'
_INTEGER_PATTERN = r"\A-?[0-9]++\z"


def parse_tsv_fields(line_col: str, n_fields: int) -> Column:
    """Split an unquoted TSV line, returning null unless it has exactly ``n_fields`` fields.

    Empty and ``\\N`` fields become null.
    """
    fields = rf"transform(split({line_col}, '\t', -1), field -> if(field IN ('', r'\N'), NULL, field))"
    tab_count = rf"octet_length({line_col}) - octet_length(replace({line_col}, '\t'))"
    return expr(f"if({tab_count} = {n_fields - 1}, {fields}, NULL)")


def parse_csv_fields(line_col: str, n_fields: int) -> Column:
    """Split and unquote a CSV line, returning null unless it has exactly ``n_fields`` valid fields.

    A valid field either has no commas or quotes, or is fully quoted with inner quotes doubled.
    Empty fields become null, whether quoted or not.
    """
    terminated_line = f"concat({line_col}, ',')"
    unquoted = """
        CASE WHEN field IN ('', '""') THEN NULL
             WHEN startswith(field, '"')
                 THEN replace(substr(field, 2, length(field) - 2), '""', '"')
             ELSE field END"""
    fields = f"transform(regexp_extract_all({terminated_line}, r'{_CSV_FIELD_PATTERN}'), field -> {unquoted})"
    return expr(
        rf"if({terminated_line} RLIKE r'\A(?:{_CSV_FIELD_PATTERN}){{{n_fields}}}\z', {fields}, NULL)"
    )


def parse_bigint(text: str) -> Column:
    """Parse an optional minus sign and ASCII digits as bigint; null if invalid or out of range."""
    return expr(
        f"if({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS bigint), NULL)"
    )
