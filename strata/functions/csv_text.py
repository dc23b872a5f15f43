"""Expressions for splitting CSV text into lines and fields and inferring cell types.

Spark's CSV reader uses one header for all files and accepts unclosed quotes. Landed files each
have their own header and must be validated individually, so they are parsed with these expressions.
"""

from strata.functions.times import DATE, parse_plain_time

# CSV column types from narrowest to widest; each accepts all values of the preceding types.
CELL_TYPES = ("empty", "integer", "number", "text")

BYTE_ORDER_MARK = "\ufeff"

# Spreadsheets write whole numbers as 12.0.
WHOLE_NUMBER = r"^(-?[0-9]++)(?:\.0++)?\z"
NUMBER = r"^(-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]{1,2})?)\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
FIELD_AND_COMMA = r'((?:[^,"]++|"[^"]*+")*+),'


def lines(content: str) -> str:
    """Split file content into non-empty lines, stripping any leading byte-order mark."""
    text = f"if(startswith({content}, '{BYTE_ORDER_MARK}'), substr({content}, 2), {content})"
    return non_empty_lines(text)


def non_empty_lines(text: str) -> str:
    """Split text on LF or CRLF and drop empty lines."""
    return rf"array_remove(split(replace({text}, '\r\n', '\n'), '\n'), '')"


def has_unclosed_quote(line: str) -> str:
    """Check whether a line has an odd number of double quotes."""
    return f"""((octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 1)"""


def _split_outside_quotes(line: str) -> str:
    return f"regexp_extract_all(concat({line}, ','), r'{FIELD_AND_COMMA}', 1)"


def field_count(line: str) -> str:
    """Count the fields in a line; null if it has an unclosed quote."""
    return f"""CASE
        WHEN NOT contains({line}, '"')
            THEN octet_length({line}) - octet_length(replace({line}, ',')) + 1
        WHEN NOT {has_unclosed_quote(line)} THEN size({_split_outside_quotes(line)})
    END"""


def fields(line: str) -> str:
    """Split a well-formed line into fields, stripping outer quotes and unescaping doubled ones."""
    unquoted = """if(
        length(field) > 1 AND startswith(field, '"') AND endswith(field, '"'),
        replace(substr(field, 2, length(field) - 2), '""', '"'),
        field)"""
    return f"""if(
        contains({line}, '"'),
        transform({_split_outside_quotes(line)}, field -> {unquoted}),
        split({line}, ','))"""


def cell_type_rank(cell: str) -> str:
    """Return the index in ``CELL_TYPES`` of the narrowest type that can represent a cell."""
    return rf"""CASE
        WHEN {cell} IS NULL OR trim({cell}) = '' THEN 0
        WHEN trim({cell}) NOT RLIKE r'^-?[0-9]++(?:\.[0-9]++)?\z' THEN 3
        WHEN contains({cell}, '.') THEN 2
        ELSE 1
    END"""


def parse_cell(cell: str, data_type: str) -> str:
    """Parse a cell as the given Spark type; null if it is empty or invalid."""
    if data_type == "string":
        return f"nullif({cell}, '')"
    text = f"trim({cell})"
    if data_type == "timestamp":
        return parse_plain_time(text)
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        text = _extract_or_null(text, WHOLE_NUMBER)
    elif data_type.startswith(("float", "double", "decimal")):
        text = _extract_or_null(text, NUMBER)
    elif data_type == "date":
        text = _extract_or_null(text, rf"^({DATE})\z")
    return f"try_cast({text} AS {data_type})"


def _extract_or_null(text: str, pattern: str) -> str:
    """Extract the first capture group, or null if there is no match.

    A plain cast would accept ``12f`` and is slow on invalid input.
    """
    return f"nullif(regexp_extract({text}, r'{pattern}', 1), '')"
