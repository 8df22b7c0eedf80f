"""Decode downloaded bytes to text using the charset declared by the site."""

import re
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML requires the charset declaration to appear within this many bytes.
_CHARSET_SNIFF_BYTES = 1024
_META_CHARSET = re.compile(
    rb"""\s*<.*?\bmeta\s[^>]*charset\s*=\s*["']?([\w:.-]+)""", re.I | re.S
)


def decode_text(content: Column | str, charset: Column | str) -> Column:
    """Decode a binary column to text by applying `decoded` in an Arrow UDF."""

    def decode(contents: pa.Array, charsets: pa.Array) -> pa.Array:
        return pa.array(
            map(decoded, contents.to_pylist(), charsets.to_pylist()), pa.string()
        )

    return F.arrow_udf(decode, "string")(content, charset)


def decoded(content: bytes | None, charset: str | None) -> str | None:
    """Decode bytes using the response charset, falling back to the page's `<meta>` charset.

    If neither is usable, try UTF-8 and then Latin-1, which decodes any byte sequence without
    data loss.
    """
    if content is None:
        return None
    meta_match = _META_CHARSET.match(content[:_CHARSET_SNIFF_BYTES])
    for encoding in filter(None, [charset, meta_match and meta_match[1].decode()]):
        with suppress(LookupError, ValueError):
            return (
                content.decode(encoding, errors="replace")
                .encode(errors="replace")
                .decode()
            )
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode("latin-1")
