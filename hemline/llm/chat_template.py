"""A reversible chat template that delimits turns with markers and escapes control strings."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

# Opening and closing markers for each role. Other roles are written by name between ROLE_OPEN and ROLE_CLOSE.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
BEGIN = "<s>"
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
TURN_CLOSE = "[/TURN]"

_BRACKETED = re.compile(r"[<\[][^<>\[\]\\]+[>\]]")
_ESCAPE_PAIR = re.compile(r"\\(.)", re.DOTALL)


class ChatTemplate:
    """Renders chat turns between markers, preventing injection of markers or ``reserved`` strings.

    Escaping doubles each backslash and inserts a backslash after the first character of each control string.
    """

    def __init__(
        self,
        role_markers: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        reserved: Sequence[str] = (),
    ):
        self.role_markers = dict(role_markers)
        self._roles = {opening: role for role, (opening, _) in role_markers.items()}
        turn_markers = (marker for pair in role_markers.values() for marker in pair)
        self.markers = list(
            dict.fromkeys([BEGIN, ROLE_OPEN, ROLE_CLOSE, TURN_CLOSE, *turn_markers])
        )
        controls = [*self.markers, *reserved]
        if len(self._roles) < len(role_markers) or not all(
            map(_BRACKETED.fullmatch, controls)
        ):
            raise ValueError(
                "Control strings must be bracketed, and each role needs its own opening marker"
            )
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
        self._needs_escape = re.compile("|".join([r"\\", *first_char_patterns]))
        self._marker = re.compile(f"({'|'.join(map(re.escape, self.markers))})")

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in ``text``."""
        return self._needs_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(escaped: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return _ESCAPE_PAIR.sub(r"\1", escaped)

    def render(
        self, turns: Iterable[tuple[str, str]], begin: bool = True
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns, returning the string and the (start, end) span of each turn's text."""
        parts = [BEGIN if begin else ""]
        spans, offset = [], len(parts[0])
        for role, text in turns:
            opening, closing = self.role_markers.get(role) or (
                ROLE_OPEN + self.escape(role) + ROLE_CLOSE,
                TURN_CLOSE,
            )
            parts.append(opening + self.escape(text) + closing)
            spans.append(
                (offset + len(opening), offset + len(parts[-1]) - len(closing))
            )
            offset += len(parts[-1])
        return "".join(parts), spans

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Parse a string produced by ``render`` back into (role, text) turns."""
        _, *parts = self._marker.split(rendered)
        role = ""
        for marker, content in zip(parts[::2], parts[1::2]):
            if marker == ROLE_OPEN:
                role = self.unescape(content)
            elif marker == ROLE_CLOSE or marker in self._roles:
                yield self._roles.get(marker, role), self.unescape(content)
