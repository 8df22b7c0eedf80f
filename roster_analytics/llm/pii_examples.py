"""A small labelled dataset for training a tagger on common PII formats.

All values are synthetic and generated from the templates below. In a template, `#` is a digit, `~`
a number up to 255, `^` a hex digit, `{w}` a word and `{W}` a capitalized word, and `[kind:...]`
marks a span. Labelled rows from the target corpus can extend or replace this dataset.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roster_analytics.llm.pii_patterns import passes_luhn

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# PII formats that are recognizable without context.
_PLAIN_TEMPLATES = (
    "[email:{w}@{w}.com]",
    "[email:{w}.{w}@{w}.{w}]",
    "[email:{w}.##@{w}#.{w}.com]",
    "[email:{W}_{w}##@{w}-{w}.org]",
    "[email:{w}+{w}@{w}.{w}.{w}]",
    "[email:{w} at {w} dot com]",
    "[email:{w} dot {w} at {w} dot org]",
    "[email:{w} (at) {w} (dot) {w}]",
    "[email:{w}(at){w}.{w}]",
    "[ip:~.~.~.~]",
    "[ip:##.#.#.~]",
    "[ip:~.~.##.#]:####",
    "[ip:####:d#^:#a^^:#:e^#^:b#^^:###:c#^^]",
    "[card:################]",
    "[card:#### #### #### ####]",
    "[card:####-####-####-####]",
    "[card:#### ###### #####]",
    "[phone:+# (###) ###-####]",
    "[phone:+## ## #### ####]",
    "[phone:+## ### #######]",
    "[phone:+###########]",
    "[phone:(###) ###-####]",
    "[phone:###-###-####]",
    "[phone:###.###.####]",
    "[phone:## ## ## ## ##]",
    "[account:###-##-####]",
    "[account:DE## #### #### #### #### ##]",
)
# Context prefixes, paired with templates for the values that follow them.
_PREFIXED_TEMPLATES = (
    (
        (
            "Mr. ",
            "Mrs. ",
            "Ms ",
            "Dr. ",
            "Prof. ",
            "Herr ",
            "Frau ",
            "Mme ",
            "Señor ",
            "Señora ",
        ),
        ("[person:{W}]", "[person:{W} {W}]", "[person:{W} {W}-{W}]"),
    ),
    (
        ("my name is ", "Name: ", "Dear ", "signed by "),
        ("[person:{W} {W}]", "[person:{W}]"),
    ),
    (
        ("phone: ", "Tel. ", "call ", "fax "),
        ("[phone:##########]", "[phone:#### ######]"),
    ),
    (
        ("IBAN ", "account no. ", "passport "),
        ("[account:GB##^^^^########]", "[account:#########]"),
    ),
    (
        ("token = ", "api_key=", "secret: ", "password = ", "Bearer "),
        (
            '"[secret:a#^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^]"',
            "[secret:^^^^#^^^b^^^^^^^^^^^]",
        ),
    ),
)
# Hard negatives: text that resembles PII but should not be tagged.
_NEGATIVE_TEMPLATES = (
    "version #.#",
    "v#.##.#",
    "#.#.#",
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "##:##:##",
    "####-####",
    "#### #### ####",
    "$#,###.##",
    "###,###,###",
    "##%",
    "#.######",
    "# + # = ##",
    "(###)",
    "ISBN ###-#-##-######-#",
    *("#" * length for length in range(1, 14)),
    "https://{w}.com/{w}/###",
    "{w}.{w}",
    "@{w}",
    "{w}##",
    "commit a#^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^",
    '{w} = "{w}"',
    "{W} {W} {W}",
    "{W} | {W} | {w}",
    "{W} {W}-{W} #.#",
    "{W} {W} {W} {W} {W} {W} {W} {W} {W}",
    "by {W} {W}",
    "at at at at at at at",
    "no. {W}",
    "the dot",
    "my name",
    "a dear {w}",
    "the secret token",
    "call {w}",
)
# Words from the templates above that usually appear in non-PII text.
_COMMON_WORDS = (
    "at",
    "at",
    "at",
    "At",
    "is",
    "Is",
    "by",
    "By",
    "no",
    "No",
    "my",
    "a",
    "A",
)
_SEPARATORS = (" ",) * 12 + (", ", ". ", "; ", " - ", "? ")
_SPAN_MARKUP_PATTERN = re.compile(r"([^\[]*)(?:\[(\w+):(.*)\](.*))?")
_NOISE_CHARACTERS = string.punctuation.replace("@", "")


def generate_labelled_examples(
    spark: SparkSession, rows: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate `rows` examples, each with random words around one or two filled templates.

    The result has the schema `LABELLED_SCHEMA`.
    """
    rng = random.Random(seed)
    examples = pa.Table.from_pylist([_generate_example(rng) for _ in range(rows)])
    return spark.createDataFrame(examples, LABELLED_SCHEMA)


def _generate_example(rng: random.Random) -> dict:
    parts = []
    for _ in range(rng.randint(1, 2)):
        parts += [*_generate_filler_words(rng), _choose_template(rng)]
    use_uppercase = rng.random() < 0.05
    add_noise = rng.random() < 0.1
    text, spans = "", []
    for part in [*parts, *_generate_filler_words(rng)]:
        prefix, kind, value, suffix = _SPAN_MARKUP_PATTERN.fullmatch(part).groups("")
        text += _fill_template(prefix, rng)
        start = len(text)
        text += (
            _generate_card_number(value, rng)
            if kind == "card"
            else _fill_template(value, rng)
        )
        if kind:
            spans.append({"kind": kind, "start": start, "end": len(text)})
        noise = rng.choice(_NOISE_CHARACTERS) * rng.randint(2, 3) + " "
        text += _fill_template(suffix, rng) + (
            noise if add_noise else rng.choice(_SEPARATORS)
        )
    return {"text": (text.upper() if use_uppercase else text).rstrip(), "spans": spans}


def _generate_filler_words(rng: random.Random) -> list[str]:
    templates = ["{w}", "{W}", rng.choice(_COMMON_WORDS)]
    words = rng.choices(templates, [5, 2, 2], k=rng.randint(0, 4))
    # Headings and keyword lists repeat the same word shape and must not be tagged as one long span.
    return words[:1] * 12 if rng.random() < 0.04 else words


def _choose_template(rng: random.Random) -> str:
    prefixed = "".join(map(rng.choice, rng.choice(_PREFIXED_TEMPLATES)))
    return rng.choices(
        [rng.choice(_PLAIN_TEMPLATES), prefixed, rng.choice(_NEGATIVE_TEMPLATES)],
        [3, 2, 4],
    )[0]


def _generate_card_number(template: str, rng: random.Random) -> str:
    prefix = _fill_template(template, rng)[:-1]
    return next(filter(passes_luhn, (prefix + digit for digit in string.digits)))


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: str(rng.randrange(256)),
        "^": lambda: rng.choice(string.hexdigits),
        "{w}": generate_word,
        "{W}": lambda: generate_word().title(),
    }
    return re.sub(r"[#~^]|\{[wW]\}", lambda match: generators[match[0]](), template)
