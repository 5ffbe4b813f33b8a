"""Labelled training data for bootstrapping a PII tagger without annotations. All values are synthetic."""

import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from rentloom.functions.sql import create_literal_df
from rentloom.llm.word_shapes import CUE_WORDS, GIVEN_NAMES

# Template placeholders: 9 is a digit, N an integer up to 255, w a word, W a capitalised word, S a short capitalised
# word, U an uppercase word, G a given name, Y a year, h a hexadecimal digit and k an alphanumeric character.
# Each entry is (kind, possible prefixes, value templates).
_PII_TEMPLATES = (
    (
        "email",
        ("", "", "mail", "Contact:"),
        ("w@w.w", "w.w@w.w", "w.99@w9.w.w", "W_w9@w-w.w", "w+w@w.w.w", "U.99@U9.U.U"),
    ),
    (
        "ip",
        ("", "", "IP", "host"),
        ("N.N.N.N", "N.N.N.N", "N.N.N.N", "hhhh:hhh:hhhh:hh::hhhh:hhh"),
    ),
    (
        "card",
        ("", "", "card"),
        (
            "9" * 16,
            "9" * 16,
            "9999 9999 9999 9999",
            "9999-9999-9999-9999",
            "9999 999999 99999",
        ),
    ),
    (
        "phone",
        ("", "", "call", "Tel."),
        ("+9 (999) 999-9999", "(999) 999-9999", "999-999-9999", "+99 99 9999 9999"),
    ),
    (
        "phone",
        ("Phone:", "Tel.", "fax"),
        ("999 9999999", "999-9999", "999.999.9999", "9" * 10),
    ),
    (
        "secret",
        ("token =", "api_key =", "secret:", "key", "Bearer"),
        ("h" * 40, "h" * 32, "k" * 24, "w_" + "k" * 30),
    ),
    ("secret", ("password:", "password ="), ("w99", "W9999", "k" * 10)),
    (
        "person",
        (
            "Mr.",
            "Mrs.",
            "Ms",
            "Dr.",
            "Prof.",
            "Herr",
            "Frau",
            "Mme",
            "Sra.",
            "name is",
            "Name:",
        ),
        ("W", "W W"),
    ),
    ("person", ("",), ("G W",)),
    (
        "address",
        ("", "at"),
        (
            "N W {Street}",
            "N W {Road}",
            "9999 W {Avenue}",
            "N W {Lane}",
            "N W {Boulevard}",
        ),
    ),
)
_NON_PII_TEMPLATES = (
    *(
        "9999",
        "N",
        "N",
        "9.9",
        "9.9.",
        "9.99.9",
        "$N.99",
        "99%",
        "9,999",
        "999,999",
        "99:99",
        "(9999)",
        "N-N",
    ),
    *(
        "9999-99-99",
        "99/99/9999",
        "9999-9999",
        "N W",
        "w9",
        "U9",
        "w-w",
        "w's",
        "(w)",
        '"w"',
        "w = N",
        'w = "w"',
    ),
    *(
        "{version} 9.",
        "{Version} 9.9.",
        "U U-U 9.9.",
        "{https}://w.w/w",
        "w.w",
        "@w",
        "w_w",
        "-",
        "|",
        "&",
    ),
)
# Non-PII text that resembles PII: years before street names, ISBNs, order numbers, checksums and code.
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "{In} Y W {Street}",
        "{in} Y W {Road}",
        "{since} Y W {Avenue}",
        "{After} Y W {Street}",
        "W {Street}",
        "{in} Y",
    ),
    *(
        "{ISBN 978}-9-999-99999-9",
        "{ISBN} 9-999-99999-9",
        "{ISBN: 978}9999999999",
        "{978}-9-99-999999-9",
    ),
    *(
        "{ISSN} 9999-9999",
        "{doi} 99.9999/w.Y.99",
        "{order} 9999999999",
        "{Invoice} 999-9999",
        "Y-Y",
        "999.999",
    ),
    *(
        "{commit} " + "h" * 40,
        "{checksum} " + "h" * 32,
        "{MD5:} " + "h" * 32,
        "9." + "9" * 15,
        "9" * 10,
        "9" * 29,
    ),
    *(
        "{name} w",
        "{name is} w",
        "{name} W",
        "{name}. W w",
        "{key} w",
        '{key} "w"',
        "{token} w_w",
        "{key} w.w(w)",
    ),
    *(
        "{call} w.w()",
        "{token} = w()",
        "{key} = w",
        "{password} w",
        "{0x}hhhhhhhh",
        "9.9{e}-99",
        "999_999_999",
    ),
    *(
        "9 9 999",
        "N N N",
        "N N 9999",
        "9 99999",
        "N, N, N,",
        "(9, 9)",
        "[N, N]",
        "99 U 99",
        "9{e}999",
        "{0b}9999999",
    ),
)
# Synthetic code snippets are built by joining a few of these fragments at random.
_CODE_WORDS = ("w", "w", "w", "w", "W", "WW", "w_w", "__w__", "U", "U_U", "9", "N")
_CODE_SEPARATORS = (
    ".",
    ".",
    ".",
    "(",
    "(",
    "().",
    "[",
    "=",
    "/",
    "-",
    ":",
    "::",
    "+",
    "_",
    "*",
    "('",
    ",",
)
_CODE_WRAPPERS = (
    "%s",
    "%s",
    "%s",
    "%s()",
    "%s)",
    "%s,",
    "%s):",
    '"%s"',
    '"%s()"',
    "'%s'",
    "*%s*",
    "<%s>",
    "[%s]",
    "@%s",
)
_PROSE_TEMPLATES = (
    *["w"] * 12,
    "w,",
    "w.",
    "w. W",
    "w. W",
    "W",
    "W.",
    "W W",
    "S. W",
    "S. W W",
    "S. W.",
    "S W",
    "U",
    "w:",
)
_LINE_SUFFIXES = (*[""] * 12, "!!", "###", "$$$", "%%%", "&&&", "***", " |")


def _fill_template(template: str, rng: Random) -> str:
    """Replace the template's placeholders with random values. Text in braces is treated as a literal."""

    def generate_word() -> str:
        return "".join(
            rng.choices(
                string.ascii_lowercase,
                k=rng.choice((1, 2, 3, 3, 4, 5, 6, 7, 9, 12, 17)),
            )
        )

    generators = {
        "9": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(256)),
        "w": generate_word,
        "W": lambda: generate_word().capitalize(),
        "S": lambda: generate_word()[:3].capitalize(),
        "U": lambda: generate_word().upper(),
        "G": lambda: rng.choice(GIVEN_NAMES).capitalize(),
        "Y": lambda: str(rng.randrange(1700, 2040)),
        "h": lambda: rng.choice("0123456789abcdef"),
        "k": lambda: rng.choice(string.ascii_letters + string.digits),
    }
    parts = template.replace("}", "{").split("{")
    parts[::2] = [
        "".join(generators[char]() if char in generators else char for char in part)
        for part in parts[::2]
    ]
    return "".join(parts)


def _generate_code_template(rng: Random) -> str:
    parts = [
        rng.choice(choices)
        for _ in range(rng.randint(1, 4))
        for choices in (_CODE_SEPARATORS, _CODE_WORDS)
    ]
    return rng.choice(_CODE_WRAPPERS) % "".join(parts[1:])


def _generate_example(rng: Random) -> tuple[str, list[dict]]:
    text = ""
    spans = []
    suffix = rng.choice(_LINE_SUFFIXES)
    for _ in range(rng.randint(1, 12)):
        draw = rng.random()
        if draw < 0.12:
            kind, prefixes, templates = rng.choice(_PII_TEMPLATES)
            quote = rng.choice(('"', "")) if kind == "secret" else ""
            text += f"{rng.choice(prefixes)} ".lstrip() + quote
            value = _fill_template(rng.choice(templates), rng)
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
            text += value + quote + rng.choice(("", "", "", ".", ","))
        elif draw < 0.14:
            text += f"{rng.choice(CUE_WORDS)} {_fill_template('w', rng)}"
        elif draw < 0.24:
            text += _fill_template(_generate_code_template(rng), rng)
        else:
            text += _fill_template(
                rng.choice(
                    _HARD_NEGATIVE_TEMPLATES
                    if draw < 0.31
                    else _NON_PII_TEMPLATES if draw < 0.42 else _PROSE_TEMPLATES
                ),
                rng,
            )
        text += f"{suffix} "
    return text.rstrip(), spans


def generate_synthetic_examples(
    spark: SparkSession, n_rows: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate rows of random words, code, numbers and PII, with ``text`` and ``spans`` of (kind, start, end)."""
    rng = Random(seed)
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    return create_literal_df(
        spark, [_generate_example(rng) for _ in range(n_rows)], schema
    )
