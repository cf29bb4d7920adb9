"""Convert HTML descriptions to plain text."""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rolemill.functions.text import SPACE, or_empty, strip
from rolemill.schemas import STRING

# Applied in order after entity decoding: line breaks, other tags, whitespace, blank lines.
_REWRITES = (
    (rf"(?i)<br{SPACE}*+/?>", "\n"),
    # Capture and preserve all text after an unclosed '<' to avoid rescanning from each later '<'.
    (r"<(?:[^>]++>|(?=[^>]*+\z)(?<=(<))([^>]*+))", "$1$2 "),
    (r"[ \t\r\f\x0B]{2,}|[\t\r\f\x0B]", " "),
    (rf"\n{SPACE}*\n", "\n"),
)


def _decode(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Truncating to eight digits is safe
        # because the value is still outside the Unicode range.
        return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _decode_batch(texts: pa.Array) -> pa.Array:
    return pa.array([text and _decode(text) for text in texts.to_pylist()], texts.type)


def decode_entities(text: Column) -> Column:
    """Decode HTML5 entities once. Only values containing an ampersand are sent to Python."""
    decoded = F.arrow_udf(_decode_batch, STRING)(F.when(text.contains("&"), text))
    return F.coalesce(decoded, text)


def html_to_text(markup: Column) -> Column:
    """Decode entities, then strip tags (including escaped ones) and normalize whitespace."""
    text = or_empty(decode_entities(markup))
    for pattern, replacement in _REWRITES:
        text = F.regexp_replace(text, pattern, replacement)
    return strip(text)
