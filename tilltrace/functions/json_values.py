"""Strictly typed access to schemaless JSON: mismatches return null instead of coercing or raising."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TIMESTAMP_PREFIX_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
)

# Matches a number that has an exponent or exceeds decimal precision, which a variant can only store as a double.
_INEXACT_NUMBER_PATTERN = r"[:,\[]\s*+-?(?:[0-9.]{39}|[0-9.]++[eE])"

# Captures the text up to the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9eE.+-]++)'


def with_json(df: DataFrame, source_col: str, output_col: str) -> DataFrame:
    """Parse `source_col` into `output_col` for use with `Json.parsed`; null unless it is exactly one JSON value.

    Spark's parser stops after the first value and would accept `{} junk`. To reject trailing content, the
    text is wrapped in an array with its own hash as a sentinel second element, which the parser reaches
    only if nothing comes between the two.

    For duplicate keys, the last value wins. Spark rejects them by default, so this enables
    `spark.sql.variant.allowDuplicateKeys` on the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.hash(source_col)
    wrapped = F.try_parse_json(
        F.concat(
            F.lit("["), source_col, F.lit(","), sentinel.cast("string"), F.lit("]")
        )
    )
    is_complete = F.try_variant_get(output_col, "$[1]", "int") == sentinel
    return df.withColumn(output_col, wrapped).withColumn(
        output_col, F.when(is_complete, F.col(output_col))
    )


def with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown. Use for expensive columns that are filtered on.

    Spark pushes a filter below a projection by inlining the projected expressions, which would re-parse a
    message for every field the filter references. Filters on a generator's output are not pushed below it.
    """
    fields = F.inline(F.array(F.struct(*columns.values()))).alias(*columns)
    return df.select(*(name for name in df.columns if name not in columns), fields)


@dataclass(frozen=True, eq=False)
class Json:
    """A JSON path into a variant column. Index it to reach nested values; accessors return null on a type mismatch.

    >>> Json.parsed("body")["data"]["amount"].integer()
    """

    variant: Column | str
    path: str = "$"

    @classmethod
    def parsed(cls, col_name: str) -> Json:
        """Return the root value that `with_json` parsed into `col_name`."""
        return cls(col_name)[0]

    def __getitem__(self, key: str | int) -> Json:
        return Json(
            self.variant,
            f"{self.path}[{key}]" if isinstance(key, int) else f"{self.path}.{key}",
        )

    def is_object(self) -> Column:
        """Check whether the value is a JSON object. Never null."""
        return self._cast("struct<>").isNotNull()

    def string(self) -> Column:
        """Extract a JSON string, decoding escape sequences."""
        return self._exactly("STRING")

    def integer(self) -> Column:
        """Extract a 64-bit JSON integer; return null for quoted digits, fractions and exponents."""
        return self._exactly("BIGINT")

    def unwrapped_integer(self, wrapper_key: str | None = None) -> Column:
        """Extract an integer that is plain (`"id": 5`) or nested, by default under its own key (`"id": {"id": 5}`)."""
        return F.coalesce(
            self[wrapper_key or self.path.rpartition(".")[2]].integer(), self.integer()
        )

    def instant(self) -> Column:
        """Parse a valid `YYYY-MM-DDThh:mm:ss[.fraction]Z` timestamp, truncated to microseconds."""
        return F.regexp_extract(
            self._cast("string"), _TIMESTAMP_PREFIX_PATTERN + r"(\.[0-9]{1,9})?Z\z", 0
        ).try_cast("timestamp")

    def utc_seconds(self) -> Column:
        """Parse a valid `YYYY-MM-DDThh:mm:ss` timestamp as UTC."""
        text = F.regexp_extract(
            self._cast("string"), _TIMESTAMP_PREFIX_PATTERN + r"\z", 0
        )
        return F.concat(text, F.lit("Z")).try_cast("timestamp")

    def value(self) -> Column:
        """Extract a value of any type as a variant."""
        return self._cast("variant")

    def elements(self) -> Column:
        """Extract a JSON array as an array of variants."""
        return self._cast("array<variant>")

    def exact_text(self, source_col: str) -> Column:
        """Serialize like `text`, preserving numbers as written in `source_col`, the column `with_json` parsed.

        In the rare case that a variant would round a number, all numbers are round-tripped as tagged strings.
        """
        tag = F.concat(F.lit("n"), F.md5(source_col))
        quoted = F.regexp_replace(
            source_col,
            F.lit(_NEXT_NUMBER_PATTERN),
            F.concat(F.lit('$1"'), tag, F.lit('$2"')),
        )
        tagged = Json(
            F.try_parse_json(F.concat(F.lit("["), quoted, F.lit("]"))), self.path
        ).value()
        unquoted = F.regexp_replace(
            F.to_json(tagged), F.concat(F.lit('"'), tag, F.lit('([^"]+)"')), F.lit("$1")
        )
        is_inexact = F.col(source_col).rlike(
            _INEXACT_NUMBER_PATTERN
        ) & ~F.is_variant_null(self.value())
        return F.when(is_inexact, unquoted).otherwise(self.text())

    def text(self) -> Column:
        """Serialize the value as JSON text, or null for JSON null. Objects are cast directly to avoid a copy."""
        serialized = F.when(~F.is_variant_null(self.value()), F.to_json(self.value()))
        return F.when(self.is_object(), self._cast("string")).otherwise(serialized)

    def _cast(self, sql_type: str) -> Column:
        return F.try_variant_get(self.variant, self.path, sql_type)

    def _exactly(self, sql_type: str) -> Column:
        return F.when(
            F.schema_of_variant(self.value()) == sql_type, self._cast(sql_type)
        )
