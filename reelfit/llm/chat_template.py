"""Chat template that serializes a conversation to text and parses it back losslessly.

::

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][RESP]Hi.</s>[ROLE]tool[TEXT]42[/TEXT]

Control strings inside a text are escaped by inserting a backslash after their first character, even
if there are backslashes there already. Content can therefore never be mistaken for a marker. All
other text is unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BEGIN = "<s>"
SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

_ROLE_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[RESP]", "</s>"),
}
ROLES_WITH_MARKERS = tuple(_ROLE_MARKERS)
_OTHER_ROLE = "[ROLE]"
_OTHER_TEXT = "[TEXT]"
_OTHER_END = "[/TEXT]"

# Matches everything after the first character of a control string, escaped or not.
_CONTROL_SUFFIX_PATTERN = r"\\*+/?(?:s>|(?:SYS|INST|RESP|ROLE|TEXT)\])"

_OPENER_PATTERNS = [re.escape(opener) for opener, _ in _ROLE_MARKERS.values()]
_CLOSER_PATTERNS = [re.escape(closer) for _, closer in _ROLE_MARKERS.values()] + [
    re.escape(_OTHER_END)
]
_NAMED_ROLE_PATTERN = f"{re.escape(_OTHER_ROLE)}(.*?){re.escape(_OTHER_TEXT)}"
_TURN_PATTERN = f"(?s)({'|'.join([*_OPENER_PATTERNS, _NAMED_ROLE_PATTERN])})(.*?)(?:{'|'.join(_CLOSER_PATTERNS)})"


def escape(text: Column) -> Column:
    """Escape every control string in the text."""
    return F.regexp_replace(text, rf"[<\[](?={_CONTROL_SUFFIX_PATTERN})", r"$0\\")


def unescape(text: Column) -> Column:
    """Restore the control strings escaped by ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(?={_CONTROL_SUFFIX_PATTERN})", "$1")


def render_turn(role: Column, text: Column) -> Column:
    """Render a turn as a struct of ``opener``, escaped ``body`` and ``closer``."""
    opener = F.concat(F.lit(_OTHER_ROLE), escape(role), F.lit(_OTHER_TEXT))
    closer = F.lit(_OTHER_END)
    for role_name, (open_marker, close_marker) in _ROLE_MARKERS.items():
        opener = F.when(role == role_name, open_marker).otherwise(opener)
        closer = F.when(role == role_name, close_marker).otherwise(closer)
    return F.struct(
        opener.alias("opener"), escape(text).alias("body"), closer.alias("closer")
    )


def parse_turns(formatted_text: Column) -> Column:
    """Parse formatted text into an array with one ``role`` and ``text`` struct per turn."""

    def parse_turn(turn: Column) -> Column:
        role = unescape(F.regexp_extract(turn, _TURN_PATTERN, 2))
        for role_name, (opener, _) in _ROLE_MARKERS.items():
            role = F.when(turn.startswith(opener), role_name).otherwise(role)
        text = unescape(F.regexp_extract(turn, _TURN_PATTERN, 3))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.regexp_extract_all(formatted_text, F.lit(_TURN_PATTERN), 0), parse_turn
    )
