"""A chat template that round-trips losslessly for any turn content.

    <s>[SYS]system[/SYS][INST]user[/INST][REPLY]assistant</s>[ROLE]name[/ROLE]any other role</s>

Text is escaped by doubling backslashes and inserting one after each control string's first
character.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

BOS_TOKEN = "<s>"
_EOS_TOKEN = "</s>"
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", _EOS_TOKEN),
}
_NAME_OPEN, _NAME_CLOSE = "[ROLE]", "[/ROLE]"
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in _ROLE_MARKERS.items()}

CONTROL_STRINGS = (BOS_TOKEN, _NAME_OPEN, _NAME_CLOSE, *sum(_ROLE_MARKERS.values(), ()))
_CONTROL_PATTERN = re.compile("({})".format("|".join(map(re.escape, CONTROL_STRINGS))))
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Escape backslashes and control strings so that ``unescape`` can restore the original."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Restore text that was escaped by ``escape``."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening marker, escaped text and closing marker."""
    opening, closing = _ROLE_MARKERS.get(role) or (
        f"{_NAME_OPEN}{escape(role)}{_NAME_CLOSE}",
        _EOS_TOKEN,
    )
    return opening, escape(text), closing


def count_tokens(formatted: str, count_text: Callable[[str], int]) -> int:
    """Count one token per control string, using ``count_text`` for the text between them."""
    segments = _CONTROL_PATTERN.split(formatted)[::2]
    return len(segments) - 1 + sum(map(count_text, filter(None, segments)))


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and original text of each turn in a formatted window."""
    parts = _CONTROL_PATTERN.split(formatted)
    for before, marker, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if marker in _ROLE_BY_MARKER or marker == _NAME_CLOSE:
            yield _ROLE_BY_MARKER.get(marker) or unescape(before), unescape(after)
