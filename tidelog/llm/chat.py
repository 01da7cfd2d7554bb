"""Render conversations as training text, with round-trip validation.

Rendered text is parsed back and compared with the source turns. Turns that fail this check, for
example because they contain a control string, are escaped and the round trip is repeated until it
matches exactly. All other turns are left unchanged.
"""

import hashlib
import itertools
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidelog.llm.columns import named, null_to_empty
from tidelog.llm.tasks import SLICE_ROWS, flat_map_rows
from tidelog.operators.running import with_running_aggregates, total

_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Estimated size of a turn beyond its role and text, so empty turns also count towards part size.
_TURN_OVERHEAD = 16


class Turn(NamedTuple):
    role: str
    text: str


class ParsedConversation(NamedTuple):
    """Parsed turns and the (start, end) offsets of each turn's text in the rendered string."""

    turns: list[Turn]
    spans: list[tuple[int, int]]


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that define a chat format.

    A conversation is `begin` followed by its turns. Each turn's text is wrapped in its role's
    delimiters from `marks`. For any other role, the three `other_marks` delimit its name and text.

    A control string is escaped by inserting a backslash after its first character, in addition to
    any backslashes already there. As a result, rendered turn text never contains a control string.
    """

    begin: str = "<s>"
    marks: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: dict(_ROLE_DELIMITERS)
    )
    other_marks: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "</s>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        openers = [opener for opener, _ in self.marks.values()] + [
            self.other_marks[0],
            self.begin,
        ]
        if len(set(openers)) < len(openers):
            raise ValueError("each role needs an opening mark of its own")
        first_chars = {control[:1] for control in self._controls}
        if any(
            len(c) < 2 or "\\" in c or first_chars & set(c[1:]) for c in self._controls
        ):
            raise ValueError(
                "control strings must not be able to overlap, or hold a backslash"
            )

    def render(
        self, turns: Sequence[Turn], *, is_start: bool = True
    ) -> tuple[str, ParsedConversation]:
        """Return text that parses back to exactly `turns`, along with the parse result."""
        escaped_indices: set[int] = set()
        while True:
            body = "".join(
                self._spell(turn, i in escaped_indices) for i, turn in enumerate(turns)
            )
            text = self.begin * is_start + body
            if (parsed := self.parse(text)) and parsed.turns == list(turns):
                return text, parsed
            conflicts = {i for i, turn in enumerate(turns) if not self._survives(turn)}
            if conflicts <= escaped_indices:
                raise ValueError("the template cannot render these turns unambiguously")
            escaped_indices |= conflicts

    def parse(self, text: str) -> ParsedConversation | None:
        """Parse rendered text from left to right, returning None if it is malformed."""
        pos, parsed = len(self.begin) * text.startswith(self.begin), ParsedConversation(
            [], []
        )
        control_matches = self._control.finditer(text, pos)

        def consume_until(delimiter: str) -> tuple[int, int] | None:
            nonlocal pos
            match = next(control_matches, None)
            if not match or match[0] != delimiter:
                return None
            span, pos = (pos, match.start()), match.end()
            return span

        for opener in control_matches:
            if opener.start() != pos:
                return None
            pos = opener.end()
            if opener[0] in self._roles:
                role = self._roles[opener[0]]
                span = consume_until(self.marks[role][1])
            elif opener[0] == self.other_marks[0] and (
                role_span := consume_until(self.other_marks[1])
            ):
                role, span = self.unescape(text[slice(*role_span)]), consume_until(
                    self.other_marks[2]
                )
            else:
                return None
            if not span:
                return None
            parsed.turns.append(Turn(role, self.unescape(text[slice(*span)])))
            parsed.spans.append(span)
        return parsed if pos == len(text) else None

    def escape(self, text: str) -> str:
        return self._escapable.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escapable.sub(lambda match: match[0].removesuffix("\\"), text)

    def _spell(self, turn: Turn, escaped: bool) -> str:
        role, text = map(self.escape, turn) if escaped else turn
        if turn.role in self.marks:
            return text.join(self.marks[turn.role])
        opener, separator, closer = self.other_marks
        return opener + role + separator + text + closer

    def _survives(self, turn: Turn) -> bool:
        parsed = self.parse(self._spell(turn, escaped=False))
        return parsed is not None and parsed.turns == [turn]

    @cached_property
    def _controls(self) -> list[str]:
        controls = {
            self.begin,
            *itertools.chain(*self.marks.values()),
            *self.other_marks,
        }
        return sorted(controls, reverse=True)

    @cached_property
    def _roles(self) -> dict[str, str]:
        return {opener: role for role, (opener, _) in self.marks.items()}

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._controls)))

    @cached_property
    def _escapable(self) -> re.Pattern:
        """Pattern matching the first character of a control string and any backslashes after it."""
        patterns = (
            rf"{re.escape(c[0])}\\*+(?={re.escape(c[1:])})" for c in self._controls
        )
        return re.compile("|".join(patterns))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    part_chars: int = 262_144,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` into `part`, `text` and `loss_spans`.

    Most conversations produce one row. Longer ones are split at turn boundaries into parts of about
    `part_chars` characters, rendered by separate tasks. Concatenating them in `part` order gives
    the full conversation. `loss_spans` holds the code point ranges (end exclusive) of the trained
    role's text within each part.

    Null text and roles are treated as empty, and rows with a null `conv_id` form one conversation.
    Rows are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns, invalid UTF-8 bytes are replaced with U+FFFD, and other columns are ignored.
    """
    role, text = (F.make_valid_utf8(null_to_empty(name)) for name in ("role", "text"))
    keyed_df = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(F.isnull("turn"), "turn").alias("place"),
        role.alias("role"),
        text.alias("text"),
        # Bounded-size tiebreaker, used instead of the full text when assigning turns to parts.
        F.struct(F.left(text, F.lit(32)), F.xxhash64(text)).alias("tie"),
    )
    turn_size = F.length("role") + F.length("text") + _TURN_OVERHEAD
    offsets_df = with_running_aggregates(
        keyed_df,
        ["conversation"],
        ["place", "role", "tie"],
        before=total(turn_size).before_this_row(),
    )
    part = F.floor(F.coalesce("before", F.lit(0)) / part_chars).alias("part")
    parts_df = (
        offsets_df.groupBy("conversation", part)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias(
                "turns"
            )
        )
        .select("conversation.conv_id", "part", "turns")
    )

    def render_part(
        part_index: int, roles: list[str], texts: list[str]
    ) -> Iterator[tuple]:
        rendered, parsed = template.render(
            list(map(Turn, roles, texts)), is_start=part_index == 0
        )
        loss_mask = (role == template.trained_role for role in roles)
        yield rendered, list(itertools.compress(parsed.spans, loss_mask))

    inputs = [F.col(name) for name in ("part", "turns.role", "turns.text")]
    output_schema = "text string, loss_spans array<struct<start: int, end: int>>"
    return flat_map_rows(parts_df, inputs, render_part, output_schema, drop=["turns"])


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one audit row per conversation, computed only from its rendered text and loss spans.

    `turns_sha256` hashes the role and text of all `n_turns` turns, with a newline after each value.
    `loss_chars` and `loss_sha256` cover the unescaped text in the loss spans. Hashing is sequential,
    so a single task streams through a conversation's parts, holding only a few in memory at a time.
    """
    schema = StructType([formatted.schema["conv_id"]])
    for column in StructType.fromDDL(
        "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint"
    ):
        schema.add(column)
    arrow_schema = to_arrow_schema(schema)

    def build_summary(conv_id: object, parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            text = part["text"]
            if not (parsed := template.parse(text)):
                raise ValueError(f"conversation {conv_id} does not follow the template")
            loss_text = "".join(
                template.unescape(text[span["start"] : span["end"]])
                for span in part["loss_spans"]
            )
            turns_hash.update(
                "".join(
                    f"{role}\n{content}\n" for role, content in parsed.turns
                ).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(parsed.turns)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        loss_stats = loss_chars, loss_hash.hexdigest()
        return conv_id, n_turns, turns_hash.hexdigest(), *loss_stats, formatted_chars

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for start in range(0, len(batch), SLICE_ROWS)
            for part in batch.slice(start, SLICE_ROWS).to_pylist()
        )
        summaries = itertools.starmap(
            build_summary, itertools.groupby(parts, lambda p: p["conv_id"])
        )
        while rows := list(itertools.islice(summaries, 4096)):
            yield pa.record_batch(list(map(list, zip(*rows))), arrow_schema)

    return (
        formatted.select(*map(named, ("conv_id", "part", "text", "loss_spans")))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(audit_partition, schema)
    )
