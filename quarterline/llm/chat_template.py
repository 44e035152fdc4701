"""Chat template for formatting conversations as text and parsing them back.

Each turn's text is wrapped in an opening and a closing marker. Escaping doubles backslashes and
inserts a backslash after the first character of any marker in the text. This prevents marker
injection and is lossless.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, replace, when

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# For any other role, the first two markers wrap the role name and the third closes the turn.
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *FALLBACK_ROLE_MARKERS,
)

_CONTROL_STRING_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))


def escape(text: Column) -> Column:
    """Escape backslashes and control strings in the text."""
    backslashes_escaped = replace(text, lit("\\"), lit("\\\\"))
    return regexp_replace(
        backslashes_escaped, rf"(?=[<\[])(?={_CONTROL_STRING_PATTERN})(.)", r"$1\\"
    )


def unescape(text: str) -> str:
    """Reverse `escape` to restore the original text."""
    return re.sub(r"\\(.)", r"\1", text)


def get_role_markers(role: Column) -> tuple[Column, Column]:
    """Return the opening and closing turn markers for a role."""
    opening = concat(
        lit(FALLBACK_ROLE_MARKERS[0]), escape(role), lit(FALLBACK_ROLE_MARKERS[1])
    )
    closing = lit(FALLBACK_ROLE_MARKERS[2])
    for role_name, (opening_marker, closing_marker) in ROLE_MARKERS.items():
        opening = when(role == role_name, opening_marker).otherwise(opening)
        closing = when(role == role_name, closing_marker).otherwise(closing)
    return opening, closing


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a formatted conversation."""
    role_by_marker = {
        opening_marker: role for role, (opening_marker, _) in ROLE_MARKERS.items()
    }
    parts = re.split(f"({_CONTROL_STRING_PATTERN})", formatted_text)
    for i in range(1, len(parts), 2):
        if parts[i] in role_by_marker:
            yield role_by_marker[parts[i]], unescape(parts[i + 1])
        elif parts[i] == FALLBACK_ROLE_MARKERS[1]:
            yield unescape(parts[i - 1]), unescape(parts[i + 1])
