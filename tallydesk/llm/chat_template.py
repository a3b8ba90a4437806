"""Chat templates with round-trip validation: rendered output must parse back to the input turns."""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

# Escape levels for a turn's content, from least to most aggressive.
VERBATIM, CONTROL_STRINGS, CONTROL_CHARACTERS = range(3)


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    turn: Turn
    start: int  # offset of the turn's text in the rendered string, in code points
    end: int


class RenderResult(NamedTuple):
    text: str
    turns: list[ParsedTurn]
    n_escaped: int


class ChatTemplate:
    """Grammar for rendering and parsing a conversation of zero or more turns.

    A turn whose role is in `marks` is rendered as (opening, text, closing). Other roles use the `named` delimiters:
    (opening, role, separator, text, closing). Rendered content never contains the control strings in `controls`;
    their characters can be escaped as numeric character references such as `&#60;`.
    """

    def __init__(
        self,
        marks: Mapping[str, tuple[str, str]],
        named: tuple[str, str, str],
        controls: Sequence[str],
    ):
        self.marks = dict(marks)
        self.named = named
        self.controls = tuple(controls)
        self._roles = {opening: role for role, (opening, _) in marks.items()}
        self._opening = re.compile(_build_alternation_pattern([*self._roles, named[0]]))
        self._control = re.compile(_build_alternation_pattern(controls))
        special_chars = sorted(
            set("".join(["&", *controls, *named, *map("".join, marks.values())]))
        )
        escape_pattern = f"&#({_build_alternation_pattern([str(ord(char)) for char in special_chars])});"
        self._escape = re.compile(escape_pattern)
        self._to_escape = {
            CONTROL_STRINGS: re.compile(
                f"(?={self._control.pattern}|{escape_pattern}).", re.DOTALL
            ),
            CONTROL_CHARACTERS: re.compile(_build_alternation_pattern(special_chars)),
        }

    def render(self, turns: Sequence[Turn]) -> RenderResult:
        """Render the turns, raising the escape level of conflicting turns until the output round-trips exactly.

        Turns without a conflict are rendered verbatim.
        """
        escape_levels = [VERBATIM] * len(turns)
        for _ in (VERBATIM, CONTROL_STRINGS, CONTROL_CHARACTERS):
            rendered_turns = list(map(self._render_turn, turns, escape_levels))
            text = "".join(rendered_turns)
            if (parsed := self._reread(text, turns)) is not None:
                return RenderResult(
                    text, parsed, sum(level != VERBATIM for level in escape_levels)
                )
            conflicts = [
                self._reread(rendered, [turn]) is None
                for rendered, turn in zip(rendered_turns, turns)
            ]
            escape_levels = [
                level + conflict for level, conflict in zip(escape_levels, conflicts)
            ]
        raise ValueError(
            "the template is ambiguous: no escaping makes these turns read back"
        )

    def parse(self, text: str) -> list[ParsedTurn]:
        """Parse a rendered conversation left to right, without backtracking. Raise ValueError if it is malformed."""
        turns, offset = [], 0
        while offset < len(text):
            if not (opening := self._opening.match(text, offset)):
                raise ValueError(f"no turn begins at {offset}")
            start = opening.end()
            if opening[0] in self._roles:
                role = self._roles[opening[0]]
                closing = self.marks[role][1]
            else:
                _, separator, closing = self.named
                end = self._content_end(text, start, separator)
                role = self.unescape(text[start:end])
                start = end + len(separator)
            end = self._content_end(text, start, closing)
            turns.append(
                ParsedTurn(Turn(role, self.unescape(text[start:end])), start, end)
            )
            offset = end + len(closing)
        return turns

    def unescape(self, content: str) -> str:
        return self._escape.sub(lambda match: chr(int(match[1])), content)

    def _render_turn(self, turn: Turn, level: int) -> str:
        role, text = turn
        if level != VERBATIM:
            role, text = (
                self._to_escape[level].sub(lambda match: f"&#{ord(match[0])};", field)
                for field in turn
            )
        if turn.role in self.marks:
            return text.join(self.marks[turn.role])
        opening, separator, closing = self.named
        return f"{opening}{role}{separator}{text}{closing}"

    def _reread(
        self, text: str, expected_turns: Sequence[Turn]
    ) -> list[ParsedTurn] | None:
        """Return the parsed turns if the text parses to exactly `expected_turns`, otherwise None."""
        try:
            parsed = self.parse(text)
        except ValueError:
            return None
        return (
            parsed
            if [parsed_turn.turn for parsed_turn in parsed] == list(expected_turns)
            else None
        )

    def _content_end(self, text: str, start: int, closing: str) -> int:
        end = text.find(closing, start)
        control_match = self._control.search(text, start)
        if end < 0 or control_match and control_match.start() < end:
            raise ValueError(f"the content at {start} isn't closed by {closing!r}")
        return end


def _build_alternation_pattern(strings: Sequence[str]) -> str:
    """Build a regex that matches any of the literal strings, preferring the longest."""
    return "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) or "(?!)"


BRACKETS_TEMPLATE = ChatTemplate(
    marks={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    named=("[ROLE]", "[/ROLE]", "[END]"),
    controls=(
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[/ROLE]",
        "[END]",
    ),
)
CHATML_TEMPLATE = ChatTemplate(
    marks={},
    named=("<|im_start|>", "\n", "<|im_end|>\n"),
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)
