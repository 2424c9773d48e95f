"""SQL fragments that split CSV text into records and fields and validate the fields.

Spark's CSV reader binds columns by position, needs one encoding and one header per scan and
does not report why a record is malformed. Column order, encoding and header vary between inbox
files, so they are parsed with built-in string functions instead, all in a single scan.

Commas separate fields; double quotes may enclose a field that contains commas, line breaks or
doubled quotes. A quote elsewhere is a literal character. Repeated groups are possessive, so
matching uses constant stack space regardless of field length.
"""

import re

from dailylake.functions.sql import format_literals

# Tokens that spreadsheets and databases write for a missing value.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

QUOTED_FIELD_PATTERN = r'"(?:[^"]+|"")*+"'
RECORD_PATTERN = rf'(?:[^"\r\n]+|(?<![^,\n]){QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'
_CELL_PATTERN = rf"({QUOTED_FIELD_PATTERN}|[^,]*),"
_INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"
_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# Number formats guaranteed to be in range for each type. Nearly all numbers match these.
_STRICT_NUMBER_PATTERNS = {
    "int": r"-?\d{1,9}",
    "bigint": r"-?\d{1,18}",
    "double": r"-?\d{1,18}(?:\.\d+)?",
}

# Type inference flags: the column types a value rules out, combined with bitwise OR.
_NOT_WHOLE, _NOT_NUMBER, _NOT_BOOLEAN = 1, 2, 4
TEXT_EVIDENCE = _NOT_WHOLE | _NOT_NUMBER | _NOT_BOOLEAN
TYPE_BY_EVIDENCE = {
    0: "double",
    _NOT_BOOLEAN: "bigint",
    _NOT_BOOLEAN | _NOT_WHOLE: "double",
    _NOT_WHOLE | _NOT_NUMBER: "boolean",
    TEXT_EVIDENCE: "string",
}


def records(text: str) -> str:
    """Split a file into records, including the header and dropping line terminators and empty lines."""
    return f"regexp_extract_all({text}, r'{RECORD_PATTERN}', 0)"


def extract_header(text: str) -> str:
    """Extract the header line, or an empty string if the file has no records."""
    return f"regexp_extract({text}, r'{RECORD_PATTERN}', 0)"


def split_cells(record: str) -> str:
    """Split a record into fields, preserving their quotes."""
    return f"""if(contains({record}, '"'),
                  regexp_extract_all(concat({record}, ','), r'{_CELL_PATTERN}', 1),
                  split({record}, ',', -1))"""


def unquote_cell(cell: str) -> str:
    return f"""if({cell} LIKE '"%"', replace(substr({cell}, 2, length({cell}) - 2), '\\"\\"', '"'), {cell})"""


def parse_fields(record: str) -> str:
    """Split a record into unquoted fields."""
    return f"transform({split_cells(record)}, cell -> {unquote_cell('cell')})"


def strict_cell_pattern(data_type: str) -> str:
    """Return a regex for cells guaranteed to be valid for `data_type`. Non-matching cells may still be valid."""
    if data_type not in _STRICT_NUMBER_PATTERNS:
        return rf'(?>{QUOTED_FIELD_PATTERN}|[^,"]*)'
    value_pattern = "|".join(
        [_STRICT_NUMBER_PATTERNS[data_type], *map(re.escape, NULL_TOKENS)]
    )
    return f'(?:{value_pattern}|"(?:{value_pattern})")'


def is_missing(field: str) -> str:
    return f"{field} IN ({format_literals(NULL_TOKENS)})"


def is_number(field: str, data_type: str) -> str:
    """Check whether `field` parses as a number that fits `data_type`: int, bigint or double."""
    if data_type == "double":
        return f"({field} RLIKE r'{_NUMBER_PATTERN}' AND abs(try_cast({field} AS double)) < double('Infinity'))"
    return f"({field} RLIKE r'{_INTEGER_PATTERN}' AND try_cast({field} AS {data_type}) IS NOT NULL)"


def cast_field(field: str, data_type: str) -> str:
    """Cast an already validated field to `data_type`, mapping null tokens to null."""
    return (
        f"CASE WHEN NOT {is_missing(field)} THEN try_cast({field} AS {data_type}) END"
    )


def type_evidence(field: str) -> str:
    """Compute the type inference bitmask of a single field, as a key into `TYPE_BY_EVIDENCE`."""
    return f"""
        CASE WHEN {is_missing(field)} THEN 0
             WHEN {is_number(field, "bigint")} THEN {_NOT_BOOLEAN}
             WHEN {is_number(field, "double")} THEN {_NOT_BOOLEAN | _NOT_WHOLE}
             WHEN {field} RLIKE r'(?i)^(?:true|false)\\z' THEN {_NOT_WHOLE | _NOT_NUMBER}
             ELSE {TEXT_EVIDENCE} END"""


def inferred_type(evidence: str) -> str:
    cases = " ".join(
        f"WHEN {bitmask} THEN '{data_type}'"
        for bitmask, data_type in TYPE_BY_EVIDENCE.items()
    )
    return f"CASE {evidence} {cases} END"
