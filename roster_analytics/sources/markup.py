"""Lenient HTML tokenizer for tags and text nodes. Spark's `xpath` accepts only well-formed XML."""

import html
import re
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_analytics.operators.decoding import decode_column

REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""

# Matches one HTML token. `lastgroup` identifies its type: text, comment, code (the content of a
# script or style element), attributes (a tag), or None (a doctype or other declaration).
TOKEN = re.compile(
    rf"""
      (?P<text>(?:[^<]++|<(?![a-z/!?]))++)
    | <!--(?P<comment>.*?)(?:--!?>|(?<=<!--)-?>|\Z)
    | <(?P<element>script|style)(?=[\s/>]){_ATTRIBUTES}>(?P<code>.*?)(?=</(?P=element)[\s/>]|\Z)
    | <(?P<tag>/?[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <[^>]*+>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

_ENTITY = re.compile(r"&(?:#0*([0-9]+)|#[xX]0*([0-9A-Fa-f]+)|[A-Za-z0-9]+);?")


def _decode_entity(entity: re.Match) -> str:
    decimal, hexadecimal = entity.groups()
    digits = decimal or hexadecimal
    if not digits:
        return html.unescape(entity.group())
    if len(digits) > 7:
        return REPLACEMENT_CHARACTER
    # `html.unescape` drops control characters, which HTML5 keeps.
    code_point = int(digits, 10 if decimal else 16)
    return html.unescape(f"&#{code_point};") or chr(code_point)


def decode_entities(text: str) -> str:
    """Decode named and numeric entities according to HTML5 rules."""
    return _ENTITY.sub(_decode_entity, text) if "&" in text else text


def iter_text_nodes(markup: str) -> Iterator[str]:
    """Yield text, comments and non-empty script and style content in document order.

    Whitespace-only nodes are kept: fields are selected by index, so dropping one shifts the rest.
    """
    for token in TOKEN.finditer(markup):
        token_type = token.lastgroup
        if token_type == "text":
            yield decode_entities(token["text"])
        elif token_type == "comment" or (token_type == "code" and token["code"]):
            yield token[token_type]


def nth_text_node(markup: str, index: int) -> str | None:
    """Return the text node at a zero-based index, or None. Parsing stops at that node."""
    if "<" not in markup:
        return decode_entities(markup) if markup and index == 0 else None
    return next(islice(iter_text_nodes(markup), index, None), None)


def explode_text_nodes(df: DataFrame, column: str) -> DataFrame:
    """Replace an HTML column with `node_no` (zero-based) and `node_text`, one row per text node."""

    def decode(markup: bytes | None) -> Iterator[tuple]:
        if markup:
            yield (list(iter_text_nodes(markup.decode(errors="replace"))),)

    nodes = decode_column(df, column, decode, "_nodes array<string>")
    return nodes.select("*", F.posexplode("_nodes").alias("node_no", "node_text")).drop(
        "_nodes"
    )
