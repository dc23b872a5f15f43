"""Lossless parsing of database values from strings."""

from strata.functions.csv_text import WHOLE_NUMBER
from strata.functions.times import parse_plain_time

_NUMBER_PATTERNS = {
    "bigint": WHOLE_NUMBER,
    "decimal(18,2)": r"^(-?[0-9]++(?:\.[0-9]{1,2})?+)0*+\z",
    "double": r"^(-?[0-9]++(?:\.[0-9]++)?)\z",
}


def parse_strict(text: str, data_type: str) -> str:
    """``text`` as a string, bigint, decimal(18,2), double or timestamp; null if it doesn't fit.

    Spaces around a number or time don't matter. 3.0 is a bigint, but 1.239 is no amount of money.
    A time is in UTC, and a date alone means its midnight.
    """
    if data_type == "string":
        return text
    trimmed = f"trim({text})"
    if data_type == "timestamp":
        return parse_plain_time(
            f"concat({trimmed}, if(length({trimmed}) = 10, ' 00:00:00', ''))"
        )
    value = f"try_cast(nullif(regexp_extract({trimmed}, r'{_NUMBER_PATTERNS[data_type]}', 1), '') AS {data_type})"
    return (
        f"if(abs({value}) < double('inf'), {value}, NULL)"
        if data_type == "double"
        else value
    )
