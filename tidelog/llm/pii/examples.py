"""Synthetic training sentences for the default model, since no corpus ships with PII labels.

Each sentence contains one random value that is either PII or a hard negative. The same formats
appear in both classes, so the model has to rely on checksums and context.
"""

import random
import string
from collections.abc import Iterator

# The characters that each placeholder in a format template can expand to.
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": "12345678",
    "h": "0123456789abcdef",
    "x": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}
_CARDS = ("#" * 16, "#### #### #### ####", "####-####-####-####", "#" * 15)
_PLAIN_PHONES = ("### ### ####", "0## #### ####", "###.###.####", "0### ### ###")
_FORMATTED_PHONES = ("(###) ###-####", "###-###-####")
_PLAIN_IDS = ("%########", "%## ## ####")
_DATES = ("19##-0%-1#", "1#/0%/19##", "2%.0%.200#")
_CODES = ("h" * 40, "h" * 32, "h" * 64, "*" * 23 + "#", "xx_#" + "*" * 30)
_ACCOUNTS = (
    "DE## #### #### #### #### ##",
    "GB##BANK##############",
    "NL## BANK #### #### ##",
)
_NUMBERS = tuple("#" * length for length in range(2, 27))
_SLUGS = ("xxxx-xx-xxxxxx-xxxxx-20##", "hhhhhhh#-hhhh-hhhh-hhhh-hhhhhhhhhhhh")
_NO_KEYWORD = ("",)

# Each case is (PII kind or None for negatives, format templates, context prefixes).
_CASES = (
    ("email", ("xxxx.xx@xxxxx.example",), ("", "mail ", "contact: ")),
    (
        "email",
        ("xxxxx [at] xxxx [dot] org", "xx.xxx(at)xxxxx.com"),
        ("", "write to ", "mail: "),
    ),
    (None, ("xxxx (at) xxxxx", "xx[at]##"), _NO_KEYWORD),
    (
        "ip",
        ("1##.%#.#.1##", "2001:db8:hhhh:hh:hhhh:hhh:hhhh:hh", "fe80::hhhh:hh"),
        ("", "client "),
    ),
    (
        None,
        ("9##.###.##.###", "#.#.####.###", "1#:%#:%#", "hh:hh:hh:hh"),
        ("", "build ", "from "),
    ),
    ("card", _CARDS, ("card ", "card number: ", "paid by visa ", "credit card no. ")),
    (None, _CARDS, ("", "", "order ", "tracking number ", "serial: ")),
    (None, _NUMBERS, ("", "", "page ", "total: ", "isbn ", "x", "id=")),
    (None, _NUMBERS[:5], ("card ", "call ", "key ", "born ")),
    ("phone", ("+% (###) ###-####", "+%% ## ########"), ("", "call ")),
    (None, ("+%.##", "+% ###", "+%#-##"), _NO_KEYWORD),
    ("phone", _FORMATTED_PHONES, ("", "phone: ", "call ")),
    ("phone", _PLAIN_PHONES, ("phone: ", "call me on ", "tel. ", "mobile ", "fax ")),
    (None, _PLAIN_PHONES, ("", "total ", "invoice ")),
    (None, (*_FORMATTED_PHONES, "%##-%#-%###"), ("part ", "item no. ", "ticket ")),
    ("national_id", ("%0#-%#-%###",), ("", "SSN ", "social security number: ")),
    ("national_id", _PLAIN_IDS, ("SSN: ", "social security no. ", "taxpayer id ")),
    (None, _PLAIN_IDS, ("", "order ")),
    ("bank_account", _ACCOUNTS, ("", "IBAN ", "transfer to ")),
    (None, _ACCOUNTS, ("", "tracking ", "serial ")),
    ("birth_date", _DATES, ("born ", "born on ", "date of birth: ", "DOB ")),
    (None, (*_DATES, "%.#.##"), ("", "published ", "updated: ", "release ")),
    (
        "secret",
        _CODES,
        ('token = "', "api_key=", "secret: ", "password ", "Bearer ", "KEY='"),
    ),
    (None, _CODES, ("", "commit ", "sha ", 'checksum = "', "md5: ", "/", 'id="')),
    (None, _SLUGS, ("", "/", "uuid ")),
)


def generate_annotated_sentences(count: int, seed: int = 0) -> Iterator[dict]:
    """Yield `count` rows of `text` and its PII `spans`, deterministically for a given `seed`."""
    rng = random.Random(seed)

    def fill_template(template: str) -> str:
        return "".join(
            rng.choice(_PLACEHOLDER_CHARSETS.get(char, char)) for char in template
        )

    def generate_words() -> str:
        return " ".join(
            fill_template("x" * rng.randint(2, 9)) for _ in range(rng.randint(0, 4))
        )

    for _ in range(count):
        kind, templates, prefixes = rng.choice(_CASES)
        value = fill_template(rng.choice(templates))
        before = f"{generate_words()} {rng.choice(prefixes)}".lstrip()
        if kind == "bank_account":
            value = _with_check_digits(value)
        suffix = (
            before[-1:]
            if before.endswith(("'", '"'))
            else rng.choice(("", "", ".", ","))
        )
        span = {"start": len(before), "end": len(before) + len(value), "kind": kind}
        yield {
            "text": f"{before}{value}{suffix} {generate_words()}",
            "spans": [span] if kind else [],
        }


def _with_check_digits(iban: str) -> str:
    rotated = f"{iban[4:]}{iban[:2]}00".replace(" ", "")
    remainder = int("".join(str(int(char, 36)) for char in rotated)) % 97
    return f"{iban[:2]}{98 - remainder:02d}{iban[4:]}"
