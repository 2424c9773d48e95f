"""Detect a file's encoding from its bytes and decode it without corrupting the text.

A byte-order mark (BOM) takes precedence. Without one, a file is read as UTF-8 if valid, else as ISO-8859-1.
"""

BYTE_ORDER_MARKS = {"UTF-8": "EFBBBF", "UTF-16LE": "FFFE", "UTF-16BE": "FEFF"}

FALLBACK_ENCODING = "ISO-8859-1"

# With these settings, `decode` accepts any Java charset and replaces invalid bytes with U+FFFD.
# An expression keeps that behaviour once it has been analysed.
LEGACY_CHARSET_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}

# Byte-level patterns for well-formed UTF-16: non-surrogate code units or surrogate pairs.
_VALID_ENCODING_PATTERNS = {
    "UTF-16LE": r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z",
    "UTF-16BE": r"(?s)\A(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+\z",
}


def detect_bom_encoding(content: str) -> str:
    """Return the encoding indicated by the leading BOM, or null if there is none."""
    cases = " ".join(
        f"WHEN startswith({content}, X'{bom}') THEN '{encoding}'"
        for encoding, bom in BYTE_ORDER_MARKS.items()
    )
    return f"CASE {cases} END"


def detect_encoding(content: str) -> str:
    encoding_without_bom = (
        f"if(is_valid_utf8(string({content})), 'UTF-8', '{FALLBACK_ENCODING}')"
    )
    return f"coalesce({detect_bom_encoding(content)}, {encoding_without_bom})"


def decoded(content: str) -> str:
    """Decode `content` and strip its BOM; return null if the bytes are invalid for the BOM's encoding."""
    latin1_text = f"decode({content}, '{FALLBACK_ENCODING}')"
    utf16_cases = " ".join(
        f"WHEN '{encoding}' THEN if({latin1_text} RLIKE r'{pattern}', decode(substr({content}, 3), '{encoding}'), NULL)"
        for encoding, pattern in _VALID_ENCODING_PATTERNS.items()
    )
    return f"""
        CASE {detect_bom_encoding(content)}
             WHEN 'UTF-8' THEN try_validate_utf8(string(substr({content}, 4)))
             {utf16_cases}
             ELSE coalesce(try_validate_utf8(string({content})), {latin1_text}) END"""


def decode_code_page(content: str, code_page: str) -> str:
    """Decode `content` with a legacy code page; return null on invalid bytes. Requires `LEGACY_CHARSET_CONF`."""
    text = f"decode({content}, {code_page})"
    return rf"if(contains({text}, '\uFFFD'), NULL, {text})"
