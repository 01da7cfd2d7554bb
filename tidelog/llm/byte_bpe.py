"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that it re-encodes to the same two tokens in isolation. So exactly one of the tokens that
end a prefix is compatible with the last token of the preceding prefix. A table of these last tokens
stores the encoding of every prefix: appends only add entries, and edits only change nearby entries.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, the format that
training data loaders memory-map. All operators here work row by row, without a shuffle. Other input
columns are passed through, unless an output column of the same name overwrites them.
"""

import base64
import math
import struct
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidelog.llm.columns import named, to_utf8_bytes
from tidelog.llm.splitting import PreTokenizer, unassigned_characters
from tidelog.llm.tasks import BoundedCache, flat_map_rows, cache_per_worker

# Pre-tokenization pattern for the 50k vocabularies. Each piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def encode(
    docs: DataFrame,
    rank_file: str,
    *,
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Replace `text` with its token `ids`. With `round_trip`, also add their `decoded` bytes.

    Each line of `rank_file` contains a Base64 token and its rank. There are no special tokens.
    Null or empty text produces no ids, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_codec = _make_codec_loader(docs, rank_file, pattern)

    def encode_row(content: bytes) -> Iterator[tuple]:
        ids = get_codec().encode(content)
        yield (ids, get_codec().decode(ids)) if round_trip else (ids,)

    output_schema = "ids binary, decoded binary" if round_trip else "ids binary"
    return flat_map_rows(
        docs, [to_utf8_bytes(text)], encode_row, output_schema, drop=[text]
    )


def decode(encoded: DataFrame, rank_file: str, *, ids: str = "ids") -> DataFrame:
    """Replace `ids` with their `decoded` bytes. Null decodes to empty bytes; unknown ids raise."""
    get_codec = _make_codec_loader(encoded, rank_file, SPLIT_PATTERN)

    def decode_row(packed_ids: bytes | None) -> Iterator[tuple]:
        yield (get_codec().decode(packed_ids or b""),)

    return flat_map_rows(
        encoded, [named(ids)], decode_row, "decoded binary", drop=[ids]
    )


def encode_for_editing(
    docs: DataFrame, rank_file: str, *, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode `text`, adding `ids` and a `last_tokens` table (one id per byte) for `apply_edits`."""
    get_codec = _make_codec_loader(docs, rank_file, pattern)

    def encode_row(content: bytes) -> Iterator[tuple]:
        yield get_codec().edit(b"", b"", 0, 0, _decode_utf8(content).encode())

    return flat_map_rows(
        docs, [to_utf8_bytes("text")], encode_row, "ids binary, last_tokens binary"
    )


def apply_edits(
    edits: DataFrame, rank_file: str, *, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Replace the code point range [`start`, `end`) of each `text` with `replacement`.

    The resulting `text`, `ids` and `last_tokens` match `encode_for_editing` on the edited text, but
    only table entries near the edit are recomputed. A null `start` appends, a null `end` inserts
    and a null `replacement` deletes. Out-of-range positions are clamped to the text bounds.
    """
    get_codec = _make_codec_loader(edits, rank_file, pattern)

    def edit_row(
        content: bytes,
        table: bytes | None,
        start: int | None,
        end: int | None,
        new_bytes: bytes,
    ) -> Iterator[tuple]:
        old_text = _decode_utf8(content)
        replacement = _decode_utf8(new_bytes)
        start = len(old_text) if start is None else max(start, 0)
        end = max(start, end or 0)
        byte_range = len(old_text[:start].encode()), len(old_text[:end].encode())
        edited = get_codec().edit(
            old_text.encode(), table or b"", *byte_range, replacement.encode()
        )
        yield (old_text[:start] + replacement + old_text[end:], *edited)

    inputs = [
        to_utf8_bytes("text"),
        *map(named, ("last_tokens", "start", "end")),
        to_utf8_bytes("replacement"),
    ]
    output_schema = "text string, ids binary, last_tokens binary"
    return flat_map_rows(
        edits, inputs, edit_row, output_schema, drop=["start", "end", "replacement"]
    )


class Codec:
    """Byte-level BPE encoder and decoder that builds and reads last-token tables."""

    def __init__(self, rank_lines: bytes, pre_tokenizer: PreTokenizer) -> None:
        lines = (line.split() for line in rank_lines.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._longest = max(map(len, self._ranks))
        self._spellings = pa.array(
            map(self._tokens.get, range(max(self._tokens) + 1)), pa.binary()
        )
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        self._endings = ahocorasick.Automaton()
        for rank, token in sorted(self._tokens.items()):
            self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
            if len(token) > 1:
                self._learn_merge(rank, token)
        self._endings.make_automaton()
        self._split = pre_tokenizer
        self._fitting = BoundedCache(
            lambda pair: self._stay_apart(*pair), entries=300_000
        )
        self._known = BoundedCache(
            lambda piece: self._read(self.extend(piece.encode(), []))
        )

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self._known.__getitem__, self._split(_decode_utf8(text))))

    def decode(self, ids: bytes) -> bytes:
        tokens = self._spellings.take(np.frombuffer(ids, "<u4"))
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()

    def extend(
        self, piece: bytes, last_tokens: list[int], end: int | None = None
    ) -> list[int]:
        """Extend `last_tokens` in place for each remaining prefix of `piece`, up to `end` bytes."""
        pos, compatible = len(last_tokens), self._fitting
        scan_start = max(pos - self._longest, 0)
        for offset, (token, length) in self._endings.iter(
            piece[scan_start:end].decode("latin-1")
        ):
            if scan_start + offset == pos and (
                length > pos or compatible[last_tokens[-length], token]
            ):
                last_tokens.append(token)
                pos += 1
        return last_tokens

    def edit(
        self, old_text: bytes, table: bytes, start: int, end: int, replacement: bytes
    ) -> tuple[bytes, bytes]:
        """Replace `old_text[start:end]` with `replacement`; return the ids and last-token table."""
        old_table = _unpack_ids(table)
        old_ends = (
            {pos: pos + len(piece) for pos, piece in self._pieces(old_text)}
            if old_table
            else {}
        )
        shift = len(replacement) - (end - start)
        new_end = start + len(replacement)
        edited_piece_end = min(
            (stop for stop in old_ends.values() if stop > end), default=end
        )
        ids, new_table = [], []
        for pos, piece in self._pieces(old_text[:start] + replacement + old_text[end:]):
            if pos >= new_end and pos - shift in old_ends:
                last_tokens = old_table[
                    pos - shift : min(old_ends[pos - shift], pos - shift + len(piece))
                ]
            else:
                last_tokens = old_table[
                    pos : min(old_ends.get(pos, pos), start, pos + len(piece))
                ]
                if pos <= new_end < pos + len(piece):
                    tail = old_table[
                        end : min(edited_piece_end, pos + len(piece) - shift)
                    ]
                    self._rejoin(
                        piece, self.extend(piece, last_tokens, new_end - pos), tail
                    )
            new_table += self.extend(piece, last_tokens)
            ids.append(self._read(last_tokens))
        return b"".join(ids), _pack_ids(new_table)

    def _rejoin(self, piece: bytes, last_tokens: list[int], tail: list[int]) -> None:
        """Extend `last_tokens` until it matches the old `tail`, then copy the remaining entries.

        The match must span the maximum token length.
        """
        for offset in range(self._longest, len(tail), self._longest):
            self.extend(piece, last_tokens, len(last_tokens) + self._longest)
            if last_tokens[-self._longest :] == tail[offset - self._longest : offset]:
                last_tokens += tail[offset:]
                return

    def _pieces(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        pos = 0
        for piece in map(str.encode, self._split(text.decode())):
            yield pos, piece
            pos += len(piece)

    def _read(self, last_tokens: Sequence[int]) -> bytes:
        """Backtrack through a piece's last-token table and return its packed token ids."""
        ids, end = [], len(last_tokens)
        while end:
            ids.append(last_tokens[end - 1])
            end -= len(self._tokens[ids[-1]])
        return _pack_ids(ids[::-1])

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, i.e. no merge crosses their boundary.

        Undoes their merges in reverse order. The two subtokens at the boundary would have merged
        if their merge ranks lower than the one just undone. Ties go to the leftmost merge.
        """
        merge_pairs, rank_limit = self._halves, math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left in merge_pairs and (left > right or right not in merge_pairs):
                rank_limit, left = left, merge_pairs[left][1]
            elif right in merge_pairs:
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    def _learn_merge(self, rank: int, token: bytes) -> None:
        """Find and record the pair of lower-rank tokens that merge into `token`."""
        for split_pos in range(1, len(token)):
            parts = token[:split_pos], token[split_pos:]
            pair = self._ranks.get(parts[0]), self._ranks.get(parts[1])
            parts_known = all(
                len(part) == 1 or part_id in self._halves
                for part, part_id in zip(parts, pair)
            )
            if parts_known and self._stay_apart(*pair):
                self._halves[rank], self._merged[pair] = pair, rank
                return
        raise ValueError(f"token {rank} is not a merge of two tokens of lower rank")


def _make_codec_loader(
    df: DataFrame, rank_file: str, pattern: str
) -> Callable[[], Codec]:
    rank_lines = Path(rank_file).read_bytes()
    unassigned = unassigned_characters()
    return cache_per_worker(
        df.sparkSession,
        lambda lines: Codec(lines, PreTokenizer(pattern, unassigned)),
        rank_lines,
    )


def _decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
