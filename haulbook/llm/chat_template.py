"""A chat template that wraps each turn in markers and reversibly escapes any markers in the turn's text."""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import product

Turn = tuple[str, str]
"""A (role, text) pair."""

INSTRUCTION_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a conversation as `begin` followed by its turns, each wrapped in the two `markers` of its role.

    For any other role, the role name and text are delimited by the three `other_role` markers. A marker in the
    text is escaped by inserting a backslash after its first character, even if backslashes are already there.
    This prevents text from injecting a turn or being tokenised as a control token, and it round-trips exactly.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=INSTRUCTION_MARKERS.copy
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        prefixes = [
            self.begin,
            self.other_role[0],
            *(prefix for prefix, _ in self.markers.values()),
        ]
        if len(set(prefixes)) < len(prefixes) or any(
            len(marker) < 2 or "\\" in marker for marker in self.controls
        ):
            raise ValueError(
                "Each role needs its own opener, and a marker two characters or more but no backslash."
            )
        for marker, other in product(self.controls, repeat=2):
            if (marker != other and other in marker) or any(
                other.startswith(marker[i:]) for i in range(1, len(marker))
            ):
                raise ValueError(f"The markers {marker!r} and {other!r} can overlap.")

    @cached_property
    def controls(self) -> list[str]:
        return sorted(
            {
                self.begin,
                *self.other_role,
                *(marker for pair in self.markers.values() for marker in pair),
            }
        )

    def escape(self, text: str) -> str:
        return self._marker_starts.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._marker_starts.sub(lambda match: match[0].removesuffix("\\"), text)

    def render(
        self, turns: Iterable[Turn], is_start: bool = True
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted turns and the loss mask, as code point spans covering the text of `trained_role`."""
        segments = [self.begin if is_start else ""]
        loss_spans = []
        offset = len(segments[0])
        for role, text in turns:
            before_role, before_text, after_text = self.other_role
            prefix, suffix = self.markers.get(role) or (
                before_role + self.escape(role) + before_text,
                after_text,
            )
            body = self.escape(text)
            if role == self.trained_role:
                loss_spans.append(
                    (offset + len(prefix), offset + len(prefix) + len(body))
                )
            segments += [prefix, body, suffix]
            offset += len(prefix) + len(body) + len(suffix)
        return "".join(segments), loss_spans

    def parse(self, formatted: str) -> Iterator[Turn]:
        """Parse text produced by `render` back into the original turns."""
        role_by_prefix = {prefix: role for role, (prefix, _) in self.markers.items()}
        segments = re.split(f"({'|'.join(map(re.escape, self.controls))})", formatted)
        for i in range(1, len(segments), 2):
            if segments[i] in role_by_prefix:
                yield role_by_prefix[segments[i]], self.unescape(segments[i + 1])
            elif segments[i] == self.other_role[0]:
                yield self.unescape(segments[i + 1]), self.unescape(segments[i + 3])

    @cached_property
    def _marker_starts(self) -> re.Pattern:
        """A pattern matching the first character of a marker and any backslashes before the rest of the marker."""
        return re.compile(
            "|".join(
                rf"{re.escape(marker[0])}\\*+(?={re.escape(marker[1:])})"
                for marker in self.controls
            )
        )
