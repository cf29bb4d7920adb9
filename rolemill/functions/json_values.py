"""Parse untrusted JSON as VARIANT so that one unexpected value never invalidates other fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolemill.functions.oversized_json import has_long_number, parse_oversized
from rolemill.functions.text import clean_list, strip

_DECIMAL_NUMBER = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_FALSY_LITERALS = ("false", "0", "0.0", "-0.0")


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value for duplicate JSON keys. Spark otherwise rejects the whole document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_document(rows: DataFrame, exact_integers: bool = False) -> DataFrame:
    """Parse `body` into a variant `document` column, null unless it is one complete JSON value.

    Spark parses nearly all bodies natively. Only those it rejects, e.g. for very long strings or
    deep nesting, fall back to Python. With `exact_integers`, bodies containing integers that Spark
    would round also fall back, and those integers are read as strings.
    """
    body = F.col("body")
    parsed_df = with_native_document(
        rows, has_long_number(body) if exact_integers else None
    )
    fallback = parse_oversized(
        F.when(F.isnull("document"), F.make_valid_utf8(body)), exact_integers
    )
    return parsed_df.withColumn("document", F.coalesce("document", fallback))


def with_native_document(rows: DataFrame, unless: Column | None = None) -> DataFrame:
    """Parse `body` into `document` with Spark's parser; null on failure or if `unless` is true."""
    allow_duplicate_keys(rows.sparkSession)
    body = F.col("body") if unless is None else F.when(~unless, F.col("body"))
    # Explode a single-element array so Spark doesn't repeat the parse for each use of the result.
    return rows.withColumn("document", F.explode(F.array(parse_document(body))))


def parse_document(body: Column) -> Column:
    """Parse `body` as a variant; null unless Spark finds exactly one complete JSON value."""
    # Spark's parser ignores anything after the first value. Wrap the body in an array with its own
    # hash as a sentinel, so trailing text either breaks the syntax or displaces the sentinel.
    sentinel = F.xxhash64(body)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    # Filtering a single-element array parses the text once, whereas `when` would parse it twice.
    validated = F.filter(
        F.array(wrapped),
        lambda pair: F.try_variant_get(pair, "$[1]", "long") == sentinel,
    )
    return field(F.get(validated, 0), "$[0]")


def field(value: Column | str, path: str) -> Column:
    """Extract the value at a JSON path: SQL null if missing, variant null for a JSON null."""
    return F.try_variant_get(value, path, "variant")


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object. The result is never null."""
    return value.try_cast("struct<_:boolean>").isNotNull()


def _has_type(value: Column, type_name: str) -> Column:
    return F.schema_of_variant(value) == type_name


def string_only(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(_has_type(value, "STRING"), value.try_cast("string"))


def int_only(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 32 bits, otherwise null."""
    return F.when(_has_type(value, "BIGINT"), value.try_cast("int"))


def parse_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return F.when(_has_type(value, "BOOLEAN"), value.try_cast("boolean"))


def filled_text(value: Column, path: str) -> Column:
    """Extract a path as a string; null for the feeds' missing-value markers: null, false, 0, ''."""
    text = F.try_variant_get(value, path, "string")
    is_falsy = text.isin(*_FALSY_LITERALS) & ~_has_type(field(value, path), "STRING")
    return F.when((text != "") & ~is_falsy, text)


def text_list(value: Column) -> Column:
    """Return the stripped, non-blank elements of a JSON array, or an empty array for non-arrays."""
    return clean_list(value.try_cast("array<string>"))


def coerce_to_integer(value: Column) -> Column:
    """Truncate a number or numeric string toward zero. True maps to 1 and anything else to 0."""
    text = F.regexp_replace(strip(value.try_cast("string")), r"(?<=\d)_(?=\d)", "")
    number = F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    # Exclude 2**63: the cast would saturate at this value instead of failing as larger ones do.
    truncated = F.nullif(number, F.lit(2.0**63)).try_cast("long")
    return F.coalesce(truncated, parse_boolean(value).cast("long"), F.lit(0))


def to_json_object(**values: Column) -> Column:
    """Serialize the columns as a single-line JSON object, including null fields."""
    record = F.struct(*(value.alias(name) for name, value in values.items()))
    return F.to_json(record, {"ignoreNullFields": "false"})
