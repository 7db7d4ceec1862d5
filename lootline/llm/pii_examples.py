"""Generate training lines for the PII model by inserting synthetic identifiers among corpus words.

No real personal data is used: every address and number is randomly generated from a format template.
"""

import re
from collections.abc import Iterator, Sequence
from random import Random

from lootline.llm.pii_patterns import KINDS, Span, luhn_sum

# Format placeholders: # is a digit, N a digit from 2 to 9, O a number up to 255, B a number above 255,
# H one to four hex digits, W a word and T a top-level domain.
_CARD_FORMATS = (
    "N###############",
    "N### #### #### ####",
    "N###-####-####-####",
    "N###.####.####.####",
    "3### ###### #####",
)
_FORMATS_BY_KIND = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W##@W.W.T",
        "W.##@W#.W.T",
        "W_W@W-W.T",
        "W+W@W.T",
        "W.W@W.W.T",
        "W [at] W [dot] T",
        "W(at)W.T",
        "W.W [at] W.T",
        "W.W (at) W (dot) T",
        "W @ W.T",
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "O.O.#.O",
        "2001:H:H:H:H:H:H:H",
        "2001:H::H",
        "2001:H:H::H:H",
        "fe80::H:H:H:H",
    ),
    "card": _CARD_FORMATS,
    "phone": (
        "+1 (N##) N##-####",
        "+1-N##-N##-####",
        "+N# N# #### ####",
        "+N# N## #######",
        "+N# N ## ## ## ##",
        "+N##########",
        "(N##) N##-####",
        "(N##) N## ####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "0N ## ## ## ##",
        "0N# #### ####",
        "0N##/#######",
    ),
}
# Hard negatives that resemble PII. Card formats are given an invalid check digit here.
_HARD_NEGATIVE_FORMATS = (
    *_CARD_FORMATS,
    *_CARD_FORMATS,
    "#",
    "##",
    "####",
    "######",
    "##########",
    "#.#",
    "#.##.#",
    "##.##",
    "#,###,###",
    "### ###",
    "###-####",
    "20##-0#-1#",
    "20##-0#-1# 1#:##:##",
    "1#.0#.20##",
    "0#/1#/20##",
    "19##-20##",
    "1#:##",
    "(19##)",
    "978-#-####-####-#",
    "O.B.O.O",
    "O.O.O.B",
    "B.O.O.O",
    "O.O.B.O",
    "O.O.O",
    "+##",
    "+#.##",
    "## ## ## ## ##",
    "## ### # #### ##",
    "@W",
    "W @ #.##",
    "W#",
    "W-##",
    "W#.T",
    "W.W#.T",
    "HHHHHHHHHH",
    "HH-H-H-H-HHH",
)
# Keywords that precede each kind of PII. The None entry is for hard negatives.
_CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact"),
    "ip": ("ip", "host", "address"),
    "card": ("card", "visa", "mastercard"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    None: ("version", "order", "isbn", "page", "date"),
}
_TOP_LEVEL_DOMAINS = ("example", "test", "invalid")
_PUNCTUATION = (("", ""),) * 8 + (
    ("", "."),
    ("", ","),
    ("", ";"),
    ("", "!"),
    ("(", ")"),
    ("<", ">"),
    ('"', '"'),
)


def _fill_format(template: str, rng: Random, words: Sequence[str]) -> str:
    samplers = {
        "#": lambda: rng.randrange(10),
        "N": lambda: rng.randrange(2, 10),
        "O": lambda: rng.randrange(rng.choice((10, 100, 256, 256))),
        "B": lambda: rng.randrange(256, 1000),
        "H": lambda: f"{rng.randrange(16 ** rng.randint(1, 4)):x}",
        "W": lambda: rng.choice(words).lower(),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }
    return "".join(
        str(samplers[symbol]()) if symbol in samplers else symbol for symbol in template
    )


def _with_check_digit(card_number: str, checksum_offset: int) -> str:
    return card_number[:-1] + str(
        (
            checksum_offset
            - luhn_sum(re.sub(r"\D", "", card_number[:-1]), doubling_last=True)
        )
        % 10
    )


def generate_training_lines(
    words: Sequence[str], num_lines: int, seed: int = 1
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``num_lines`` lines and their PII spans, mixing ``words`` with 1-3 identifiers or hard negatives each."""
    rng = Random(seed)
    words = [*words, *_TOP_LEVEL_DOMAINS]
    for _ in range(num_lines):
        line, spans = "", []
        for _ in range(rng.randint(1, 3)):
            kind = rng.choice([*KINDS, None, None, None])
            template = rng.choice(_FORMATS_BY_KIND.get(kind, _HARD_NEGATIVE_FORMATS))
            synthetic_value = _fill_format(template, rng, words)
            if template in _CARD_FORMATS:
                synthetic_value = _with_check_digit(
                    synthetic_value, 0 if kind else rng.randrange(1, 10)
                )
            prefix_words = rng.choices(words, k=rng.randrange(4))
            if rng.random() < 0.2:
                prefix_words.append(
                    rng.choice(_CONTEXT_KEYWORDS[kind]) + rng.choice(("", ":"))
                )
            opening, closing = rng.choice(_PUNCTUATION)
            line += "".join(f"{word} " for word in prefix_words) + opening
            if kind:
                spans.append(Span(kind, len(line), len(line) + len(synthetic_value)))
            line += f"{synthetic_value}{closing} "
        yield line + " ".join(rng.choices(words, k=rng.randrange(3))), spans
