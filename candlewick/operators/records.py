"""Texts that each hold one JSON object, as ticks, feed lines and subscriptions do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

# Field of the object that is set after each text, to tell where the text ends.
_END = "_end_of_text"


def with_json_object(df: DataFrame, text: str | Column, schema: StructType, name: str) -> DataFrame:
    """``df`` with the JSON object that ``text`` consists of under ``name``: null if it is anything else.

    Spark ignores what follows a complete value. So the text is read as a list together with one
    more object: only if the list holds exactly these two was there nothing else.

    The text is parsed once, in a one-row ``inline`` generator. It is a barrier that the
    optimizer doesn't push later filters through: a filter pushed below the parse would
    parse again for each field it tests.
    """
    text = F.col(text) if isinstance(text, str) else text
    listed = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]'))
    both = ArrayType(StructType([*schema.fields, StructField(_END, BooleanType())]))
    parsed = F.from_json(listed, both, {"allowSingleQuotes": "false"})
    staged = df.select("*", F.inline(F.array(F.struct(parsed.alias("_parsed")))))
    alone = (F.size("_parsed") == 2) & F.get("_parsed", F.lit(1))[_END]
    return staged.withColumn(name, F.when(alone, F.get("_parsed", F.lit(0)))).drop("_parsed")


def is_string(text: str | Column, field: str) -> Column:
    """True when ``field`` of the JSON object in ``text`` is a string and not, say, a number.

    The text alone tells, unless an inner object could hold a field of the same name.
    """
    text = F.col(text) if isinstance(text, str) else text
    quoted = text.rlike(rf'"{field}"\s*:\s*"')
    own = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{field}", "variant")) == "STRING"
    return F.when(quoted & (F.locate("{", text, 2) > 0), F.coalesce(own, quoted)).otherwise(quoted)
