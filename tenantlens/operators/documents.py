"""Strictly parse JSON documents stored in a string column, and update their values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

# Accept only standard JSON, with no limit on the length of string values.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
ENVELOPE_SENTINEL = "envelope seal"


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Catalyst inlines a projected expression into each filter that references it, but not through a
    generator. The value is projected first, since a generator would evaluate it in interpreted mode.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def with_json_object(
    df: DataFrame, json_column: str, data_type: str, output_column: str
) -> DataFrame:
    """Parse the JSON object in `json_column` into `output_column`, which is null if it is malformed.

    `from_json` alone returns partial results for truncated input and ignores trailing content. The
    text is therefore parsed inside an array, between two sentinels that contain its digest so that
    it cannot forge them. Both sentinels are at their expected indices only if the text is exactly
    one value. A type mismatch is reported just like a syntax error, so only rows with an error are
    parsed again, to check their syntax alone.
    """
    digest = F.col("_digest")
    sentinel = [F.lit(f'{{"{ENVELOPE_SENTINEL}":"'), digest, F.lit('"}')]
    comma = F.lit(",")
    envelope = F.concat(
        F.lit('{"content":['),
        *sentinel,
        comma,
        json_column,
        comma,
        *sentinel,
        F.lit("]}"),
    )

    def parse_envelope(element_type: DataType) -> Column:
        schema = (
            StructType()
            .add("content", ArrayType(element_type))
            .add("error", StringType())
        )
        return F.from_json(
            envelope,
            schema,
            {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
        )

    def is_envelope_valid(parsed: Column) -> Column:
        has_start, has_end = (
            F.get(parsed["content"], index)[ENVELOPE_SENTINEL] == digest
            for index in (0, 2)
        )
        return parsed["error"].isNull() & has_start & has_end

    target_type = DataType.fromDDL(data_type)
    sentinel_field = StructField(ENVELOPE_SENTINEL, StringType())
    parsed = F.col(output_column)
    document = F.get(parsed["content"], 1)
    if isinstance(target_type, StructType):
        target_type = StructType([*target_type.fields, sentinel_field])
        document = document.dropFields(f"`{ENVELOPE_SENTINEL}`")
    is_well_formed = F.when(
        parsed["error"].isNull(), is_envelope_valid(parsed)
    ).otherwise(is_envelope_valid(parse_envelope(StructType([sentinel_field]))))
    parsed_df = df.withColumn("_digest", F.md5(json_column)).withColumn(
        output_column, parse_envelope(target_type)
    )
    return with_column_once(
        parsed_df, output_column, F.when(is_well_formed, document)
    ).drop("_digest")


def with_value_at(document: Column, path: Sequence[str | int], value: Column) -> Column:
    """Return the variant `document` with `value` set at an existing path of keys and indices."""
    if not path:
        return value
    segment, *remaining_path = path

    def update_child(key: Column, child: Column) -> Column:
        return F.when(
            key == segment, with_value_at(child, remaining_path, value)
        ).otherwise(child)

    if isinstance(segment, int):
        children = F.transform(
            document.cast("array<variant>"),
            lambda child, index: update_child(index, child),
        )
    else:
        children = F.transform_values(
            document.cast("map<string, variant>"), update_child
        )
    return F.to_variant_object(children)
