"""Numbers and JSON lists inside text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_number(text: Column | str) -> Column:
    """Text of digits with an optional leading minus and decimal part as a double; NULL for any other text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), c.try_cast("double"))


def json_text(value: Column, path: str = "$") -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(found, "$", "string"))


def with_json(df: DataFrame, column: str, name: str) -> DataFrame:
    """``df`` with the one JSON value of a text column as the variant column ``name``.

    It is NULL unless the text is exactly one JSON value.  The parser alone
    would ignore what follows a value, so the text is parsed together with
    its hash, which must come back right behind it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text, pair = F.col(column), F.col("_pair")
    wrapped = F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]"))
    whole = (F.try_variant_get(pair, "$[1]", "bigint") == F.xxhash64(text)) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    parsed = df.withColumn("_pair", F.try_parse_json(wrapped))
    return parsed.withColumn(name, F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))).drop("_pair")


def json_list(value: Column | str) -> Column:
    """The elements of a JSON list as an array of variants; NULL for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")
