"""Split text into the pre-tokens that byte-level BPE encodes independently.

The set of letters and digits depends on the Unicode version, and `regex` may use a newer one than
`tiktoken`. Token ids must match those used at serving time, so `tiktoken` is the source of truth.
"""

import functools
import itertools
import re
import sys

import regex
import tiktoken

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_UNICODE_PLANE_SIZE = 0x10000
# A code point that no version of Unicode will assign.
_NONCHARACTER = chr(0xFFFF)


class PreTokenizer:
    """Split text with `pattern`, treating `unassigned` characters as neither letters nor digits.

    The matches of `pattern` must cover the entire text.
    """

    def __init__(self, pattern: str, unassigned: str) -> None:
        self._pattern = regex.compile(pattern)
        masked = sorted(unassigned + _NONCHARACTER)
        # The leading range rejects most characters much faster than the full character class.
        self._masked = re.compile(
            f"[{masked[0]}-{masked[-1]}](?<=[{_to_char_class_ranges(masked)}])"
        )

    def __call__(self, text: str) -> list[str]:
        masked_text, n_replacements = self._masked.subn(_NONCHARACTER, text)
        pretokens = self._pattern.findall(masked_text, concurrent=False)
        if not n_replacements:
            return pretokens
        offsets = itertools.accumulate(map(len, pretokens), initial=0)
        return [text[start:end] for start, end in itertools.pairwise(offsets)]


@functools.cache
def unassigned_characters() -> str:
    """Return the characters that `regex` classifies as letters or digits but `tiktoken` does not.

    They are detected with a merge-free encoding, which drops anything its pattern does not match.
    """
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "letters",
        pat_str=_LETTER_OR_DIGIT,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    unknown = []
    for start in range(0, sys.maxunicode, _UNICODE_PLANE_SIZE):
        alnum_chars = regex.findall(
            _LETTER_OR_DIGIT,
            "".join(map(chr, range(start, start + _UNICODE_PLANE_SIZE))),
        )
        known = bytes(encoding.encode_ordinary("".join(alnum_chars))).decode()
        unknown += sorted(set(alnum_chars) - set(known))
    return "".join(unknown)


def _to_char_class_ranges(characters: list[str]) -> str:
    """Format sorted `characters` as a regex character class body, one range per consecutive run."""
    runs = itertools.groupby(enumerate(characters), lambda item: ord(item[1]) - item[0])
    char_runs = ([character for _, character in run] for _, run in runs)
    return "".join(f"{run[0]}-{run[-1]}" for run in char_runs)
