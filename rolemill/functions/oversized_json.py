"""Parse the rare JSON documents that exceed the limits of Spark's built-in parser."""

import json
import re

import pyarrow as pa
from pyspark.errors import PySparkValueError
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType
from pyspark.sql.variant_utils import VariantBuilder

# VariantType limits: maximum decimal precision and document size.
_MAX_EXACT_DIGITS = 38
_MAX_VARIANT_BYTES = 128 << 20

# Far deeper than any field the pipeline reads.
_MAX_NESTING_DEPTH = 100
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]', re.DOTALL)


def has_long_number(body: Column) -> Column:
    """Check whether `body` contains a digit sequence exceeding Spark's decimal precision."""
    return body.rlike(rf"\d{{{_MAX_EXACT_DIGITS + 1}}}")


def parse_oversized(body: Column, long_integers_as_text: bool) -> Column:
    """Parse `body` as a variant; null unless it is one complete JSON value within variant limits.

    Values nested beyond `_MAX_NESTING_DEPTH` are validated, then replaced with null. Integers of
    more than 38 digits become strings if `long_integers_as_text` is set, else the nearest double.
    """

    def parse_integer(digits: str) -> int | str | float:
        if len(digits.lstrip("-")) <= _MAX_EXACT_DIGITS:
            return int(digits)
        return digits if long_integers_as_text else float(digits)

    def parse_document(text: str) -> dict[str, bytes] | None:
        try:
            value = json.loads(
                _truncate_nesting(text),
                parse_int=parse_integer,
                parse_constant=_reject_constant,
            )
            sanitized = (
                json.dumps(value, ensure_ascii=False).encode(errors="replace").decode()
            )
            return dict(
                zip(
                    ("value", "metadata"),
                    _LargeVariantBuilder(_MAX_VARIANT_BYTES).build(sanitized),
                )
            )
        except (ValueError, PySparkValueError):
            return None

    def parse_batch(bodies: pa.Array) -> pa.Array:
        parsed = [
            None if text is None else parse_document(text)
            for text in bodies.to_pylist()
        ]
        return pa.array(parsed, to_arrow_type(VariantType()))

    return F.arrow_udf(parse_batch, VariantType())(body)


class _LargeVariantBuilder(VariantBuilder):
    """Variant builder supporting the format's four-byte offsets; PySpark's is limited to three."""

    def _get_integer_size(self, value: int) -> int:
        return max((value.bit_length() + 7) // 8, 1)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _truncate_nesting(text: str) -> str:
    """Validate values that are nested too deeply and replace them with null."""
    depth, position, stack = 0, 0, [[]]
    for token in _STRING_OR_BRACKET.finditer(text):
        is_opening = token[0] in ("[", "{")
        is_closing = token[0] in ("]", "}")
        depth += is_opening
        if depth > 0 and depth % _MAX_NESTING_DEPTH == 0 and (is_opening or is_closing):
            boundary = token.start() if is_opening else token.end()
            stack[-1].append(text[position:boundary])
            position = boundary
            if is_opening:
                stack.append([])
            else:
                json.loads(
                    "".join(stack.pop()),
                    parse_int=float,
                    parse_constant=_reject_constant,
                )
                stack[-1].append("null")
        depth -= is_closing
    if depth:
        raise ValueError("the brackets don't match")
    return "".join(stack[0]) + text[position:]
