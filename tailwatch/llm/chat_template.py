"""Chat templates defined as grammars, for rendering turns to text and parsing them back."""

import itertools
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

_CHAR_REFERENCE = re.compile("&#([0-9]{1,7});")


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn with the code point offsets of its escaped text in the rendered conversation."""

    turn: Turn
    start: int
    end: int


@dataclass(frozen=True)
class Template:
    """The grammar ``conversation = begin turn*``, where each turn's text is wrapped in its role's ``markers``.

    Roles without markers are rendered as ``opening role separator text closing``. Content that would be parsed as
    template syntax is escaped with numeric character references: ``</s>`` becomes ``&#60;/s>``.
    """

    opening: str
    separator: str
    closing: str
    begin: str = ""
    markers: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn]]:
        """Render a conversation, verify that it round-trips, and return the text and the parsed turns."""
        text = self.begin + "".join(map(self._faithful, turns))
        parsed_turns = self.parse(text)
        if parsed_turns is None or [parsed.turn for parsed in parsed_turns] != list(
            turns
        ):
            raise ValueError(
                "the template is ambiguous: its markers run into each other"
            )
        return text, parsed_turns

    def parse(self, text: str) -> list[ParsedTurn] | None:
        """Parse a rendered conversation in one pass without backtracking. Return None if it is malformed."""
        if not text.startswith(self.begin):
            return None
        turns, pos = [], len(self.begin)
        while pos < len(text):
            opening = self._controls.match(text, pos)
            closing = opening and self._controls.search(text, opening.end())
            if not closing:
                return None
            start = opening.end()
            end = closing.start()
            pos = closing.end()
            role = self._roles.get((opening[0], closing[0]))
            if role is None:
                separator_pos = text.find(self.separator, start, end)
                if separator_pos < 0 or (opening[0], closing[0]) != (
                    self.opening,
                    self.closing,
                ):
                    return None
                role = unescape(text[start:separator_pos])
                start = separator_pos + len(self.separator)
            turns.append(ParsedTurn(Turn(role, unescape(text[start:end])), start, end))
        return turns

    def _faithful(self, turn: Turn) -> str:
        """Render a turn with the lowest level of escaping that round-trips."""
        for escape_role, escape_text in itertools.product(
            (str, self._escape_conflicts, _escape_all), repeat=2
        ):
            default_markers = (
                self.opening + escape_role(turn.role) + self.separator,
                self.closing,
            )
            rendered = escape_text(turn.text).join(
                self.markers.get(turn.role, default_markers)
            )
            if [parsed.turn for parsed in self.parse(self.begin + rendered) or ()] == [
                turn
            ]:
                return rendered
        raise ValueError("the template's markers collide with character references")

    def _escape_conflicts(self, content: str) -> str:
        return self._conflicts.sub(lambda match: _escape_all(match[0]), content)

    @cached_property
    def _roles(self) -> dict[tuple[str, str], str]:
        return {tuple(pair): role for role, pair in self.markers.items()}

    @cached_property
    def _controls(self) -> re.Pattern:
        """Regex matching each marker and its whitespace-stripped form, since that is what a tokenizer matches."""
        markers = {
            self.begin,
            self.opening,
            self.closing,
            *itertools.chain.from_iterable(self.markers.values()),
        }
        controls = (markers | {marker.strip() for marker in markers}) - {""}
        return re.compile(
            "|".join(
                map(
                    re.escape,
                    sorted(controls, key=lambda control: (-len(control), control)),
                )
            )
        )

    @cached_property
    def _conflicts(self) -> re.Pattern:
        return re.compile(
            f"(?={self._controls.pattern}|{_CHAR_REFERENCE.pattern}).", re.DOTALL
        )


def _escape_all(content: str) -> str:
    return "".join(f"&#{ord(character)};" for character in content)


def unescape(content: str) -> str:
    """Decode the numeric character references in ``content``."""
    return _CHAR_REFERENCE.sub(
        lambda match: chr(int(match[1])) if int(match[1]) <= 0x10FFFF else match[0],
        content,
    )


# Templates for two common families of chat models.
INSTRUCT = Template(
    "[ROLE]",
    "\n",
    "[/ROLE]",
    begin="<s>",
    markers={
        "system": ("<<SYS>>\n", "<</SYS>>\n"),
        "user": ("[INST] ", "[/INST]"),
        "assistant": ("[REPLY] ", "</s>"),
    },
)
CHATML = Template("<|im_start|>", "\n", "<|im_end|>\n")
