"""Data augmentation for the PII tagger: formats that the patterns miss, and hard negatives.

A tagger trained only on pattern matches would just learn those patterns. To help it generalise,
synthetic PII in many formats is inserted into corpus passages, as are unlabelled non-PII values.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from tickloom.llm.tagger import Example

# Template placeholders: N is a digit, O an octet (0-255), X a hexadecimal digit, W a corpus word,
# T a top-level domain and Y any character.
PII_FORMATS = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.NN@WN.W.T",
        "W_WNN@W-W.T",
        "W[at]W[dot]T",
        "W.W[at]W.T",
        "W [at] W [dot] T",
        "W.NN [at] W.W [dot] T",
        "W(at)W.T",
        "W.W (at) W (dot) T",
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "2001:XXX:XXXX:XXXX:XXXX:XXXX:XXX:XXXX",
    ),
    "card": (
        "NNNNNNNNNNNNNNNN",
        "NNNN NNNN NNNN NNNN",
        "NNNN-NNNN-NNNN-NNNN",
        "NNNN NNNNNN NNNNN",
    ),
    "phone": (
        "+N (NNN) NNN-NNNN",
        "+NN NN NNNN NNNN",
        "+NNNNNNNNNNN",
        "(NNN) NNN-NNNN",
        "(NNN) NNN NNNN",
        "NNN-NNN-NNNN",
    ),
}
HARD_NEGATIVE_FORMATS = (
    "N",
    "NN",
    "NNN",
    "NNNN",
    "(NNNN)",
    "NNNNNN",
    "N.N",
    "W N.N.",
    "vN.NN.N",
    "NN%",
    "$NN.NN",
    "N,NNN,NNN",
    "20NN-0N-NN",
    "NN/NN/NNNN",
    "20NN-0N-NN NN:NN:NN",
    "N.NNNNNNNNNNNNNN",
    "O O O O O O O O",
    "19NN-20NN",
    "[NN]",
    "(W)",
    "@W",
    "W at W",
    "W.T",
    "https://W.T/W/NNNN",
    "W-W",
    "W_W[W]",
    '"W.W(W)"',
    'W = "' + "X" * 40 + '"',
    "X" * 32,
    "YYY",
    "WYW",
)

_TOP_LEVEL_DOMAINS = (
    b"com",
    b"org",
    b"net",
    b"de",
    b"fr",
    b"es",
    b"io",
    b"edu",
    b"co.uk",
)
_ENDINGS = (b" ",) * 10 + (
    b"\n",
    b"\n",
    b". ",
    b", ",
    b".\n",
    b"!! ",
    b"; ",
    b"### ",
    b"$$$ ",
)
_ANY_CHARACTER = string.printable.replace("@", "").encode() + bytes(range(0xC2, 0xF5))


def generate_augmented_examples(
    examples: Sequence[Example], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples, each a synthetic value between snippets of unlabelled text."""
    rng = random.Random(seed)
    # Skip passages with digits or an @, which may contain PII that the patterns missed.
    clean_texts = [
        text
        for text, spans in examples
        if not spans and not re.search(rb"[0-9@]", text)
    ]
    clean_texts = clean_texts or [b"no words"]
    words = re.findall(rb"[a-z]{2,12}", b" ".join(clean_texts).lower()) or [b"word"]
    generators = {
        b"N": lambda: b"%d" % rng.randrange(10),
        b"O": lambda: b"%d" % rng.randrange(rng.choice((10, 256, 256, 256))),
        b"X": lambda: b"%x" % rng.randrange(16),
        b"W": lambda: rng.choice(words),
        b"T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        b"Y": lambda: bytes([rng.choice(_ANY_CHARACTER)]),
    }

    def generate_example() -> Example:
        kind = rng.choice((*PII_FORMATS, None, None, None))
        template = rng.choice(PII_FORMATS.get(kind, HARD_NEGATIVE_FORMATS)).encode()
        value = re.sub(rb"[NOXWTY]", lambda match: generators[match[0]](), template)
        prefix = rng.choice(clean_texts)[: rng.randrange(50)] + rng.choice(
            (b" ", b" ", b"\n")
        )
        spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
        return (
            prefix + value + rng.choice(_ENDINGS) + rng.choice(clean_texts)[:12],
            spans,
        )

    return [generate_example() for _ in range(count)]
