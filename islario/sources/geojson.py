"""Readers for GeoJSON feature collections, parsed in the JVM.

``parse_geojson`` loads each file fully into memory; ``read_geojson_in_splits`` returns the same rows for files of
any size.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from islario.functions.codes import digits_to_code
from islario.functions.columns import with_pushdown_barrier
from islario.runtime.location import PathLike
from islario.runtime.scratch import materialize
from islario.runtime.session import as_schema, set_default_conf
from islario.sources.deliveries import list_files, read_files, fail_on_parse_errors
from islario.sources.split_json import MAX_ELEMENT_BYTES, split_json

# Parse features as variants so that one with an unexpected structure cannot make the whole file unreadable.
_COLLECTION_TYPE = "struct<type:string,features:array<variant>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_EOF_SENTINEL = "end of file"
# Matches a member whose value is -0. A quote after a letter or digit always closes a string, so the pattern never
# matches inside a string.
_NEGATIVE_ZERO_PATTERN = r'"(?<=\w")\s*:\s*-0(?=\s*[,}])'


def decode_geojson_files(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its ``features``, or the ``reason`` it is unreadable."""
    # JSON allows duplicate keys (the last value wins), but variants reject them by default.
    set_default_conf(
        files_df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    )
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    # Rewrite -0 as -0.0. Otherwise it is parsed as the integer 0 and accepted as a valid numeric code.
    text = F.regexp_replace(
        F.try_validate_utf8(F.col("content").cast("string")),
        _NEGATIVE_ZERO_PATTERN,
        "$0.0",
    )
    # from_json stops after the first value, so append a sentinel that is reached only if there is no trailing content.
    wrapped_json = F.concat(F.lit("["), text, F.lit(f',{{"type":"{_EOF_SENTINEL}"}}]'))
    values = F.from_json(
        wrapped_json, f"array<{_COLLECTION_TYPE}>", _STRICT_JSON_OPTIONS
    )
    # from_json nulls a member for some syntax errors as well as for type mismatches, so reparse to tell them apart.
    reason = f"""
        CASE WHEN (array_size(_values) = 2 AND get(_values, 1).type = '{_EOF_SENTINEL}') IS NOT TRUE
                THEN 'not a JSON object'
             WHEN _values[0].type IS DISTINCT FROM 'FeatureCollection' OR _values[0].features IS NULL
                THEN IF(try_parse_json(string(content)) IS NULL, 'not a JSON object', 'not a feature collection')
        END"""
    return (
        files_df.select("*", with_pushdown_barrier(values).alias("_values"))
        .withColumn("reason", F.expr(reason))
        .selectExpr(
            *passthrough_cols,
            "IF(reason IS NULL, _values[0].features, NULL) AS features",
            "reason",
        )
    )


def _text(value: Column, *json_types: str) -> Column:
    return F.when(
        F.schema_of_variant(value).isin(*json_types), value.try_cast("string")
    )


def _get_variant_field(value: Column | str, path: str) -> Column:
    return F.try_variant_get(value, path, "variant")


def feature_property(name: str) -> Column:
    """Extract a feature property as a variant, for use with ``parse_geojson``."""
    return _get_variant_field("_feature", f'$.properties["{name}"]')


def text_property(name: str) -> Column:
    """Extract a string property, or null if the value is not a JSON string."""
    return _text(feature_property(name), "STRING")


def code_property(name: str) -> Column:
    """Extract a code property given as either an integer or a string of digits."""
    return digits_to_code(_text(feature_property(name), "STRING", "BIGINT"))


def _geometry(value: Column) -> Column:
    def parse_member(member: Column) -> Column:
        # A nested GeometryCollection has no coordinates, so store the JSON of its geometries instead.
        body = F.coalesce(
            _get_variant_field(member, "$.coordinates"),
            _get_variant_field(member, "$.geometries"),
        )
        return F.struct(
            F.try_variant_get(member, "$.type", "string").alias("type"),
            F.to_json(body).alias("coordinates"),
        )

    geometry = F.struct(
        F.try_variant_get(value, "$.type", "string").alias("type"),
        F.to_json(_get_variant_field(value, "$.coordinates")).alias("coordinates"),
        F.transform(
            F.try_variant_get(value, "$.geometries", "array<variant>"), parse_member
        ).alias("geometries"),
    )
    return F.when(value.isNotNull() & ~F.is_variant_null(value), geometry)


def parse_geojson(files_df: DataFrame, properties: Mapping[str, Column]) -> DataFrame:
    """Return one row per feature, with ``feature_idx`` (0-based per file), the given properties and ``geometry``.

    An unreadable file produces a single row with a ``reason`` and no features. Input columns other than
    ``content`` pass through.
    """
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    features_df = decode_geojson_files(files_df).selectExpr(
        *passthrough_cols,
        "reason",
        "posexplode(coalesce(features, array(NULL))) AS (_index, _feature)",
    )
    return features_df.withColumn(
        "_geometry", _get_variant_field("_feature", "$.geometry")
    ).select(
        *passthrough_cols,
        F.expr("IF(reason IS NULL, bigint(_index), NULL) AS feature_idx"),
        *(value.alias(name) for name, value in properties.items()),
        _geometry(F.col("_geometry")).alias("geometry"),
        "reason",
    )


def read_geojson_in_splits(
    spark: SparkSession,
    path: PathLike,
    properties: Mapping[str, Column],
    max_feature_bytes: int = MAX_ELEMENT_BYTES,
) -> DataFrame:
    """Return the same rows as ``parse_geojson`` for the raw or archived files at ``path``, parsing them in chunks.

    Each chunk of features is parsed as its own small collection. Chunks of other members are validated as foreign
    members of an empty collection, since a syntax error anywhere makes the file unreadable. A feature well over
    ``max_feature_bytes`` also makes its file unreadable.
    """
    (outlines_df, chunks_df), listing_df = split_json(
        spark, path, max_feature_bytes
    ), list_files(spark, path)
    decoded_df = decode_geojson_files(
        listing_df.join(outlines_df, "file", "left").withColumnRenamed(
            "text", "content"
        )
    )
    reason = f"IF(oversized, 'has a feature or header of over {max_feature_bytes} bytes', reason) AS reason"
    position_exprs = (
        "bigint(get(features, 0)) AS features_member",
        "bigint(get(features, 1)) AS commas_before",
    )
    files_df = materialize(
        decoded_df.selectExpr(*listing_df.columns, reason, *position_exprs)
    ).frame

    member_prefix = F.when(F.expr("member = features_member"), '"features":').otherwise(
        '"features":[],"other":'
    )
    document_parts = [
        F.lit('{"type":"FeatureCollection",'),
        member_prefix,
        F.col("text"),
        F.lit("}"),
    ]
    documents_df = chunks_df.join(files_df, "file").select(
        *listing_df.columns,
        F.expr("commas - commas_before AS first_idx"),
        F.concat(*(part.cast("binary") for part in document_parts)).alias("content"),
    )
    parsed_df = parse_geojson(documents_df, properties).withColumn(
        "feature_idx", F.expr("first_idx + feature_idx")
    )
    parsed_df = materialize(parsed_df.drop("first_idx")).frame

    reasons_df = parsed_df.select(*listing_df.columns, "reason").union(
        files_df.select(*listing_df.columns, "reason")
    )
    unreadable_df = (
        reasons_df.dropna(subset="reason")
        .groupBy(*listing_df.columns)
        .agg(F.min("reason").alias("reason"))
    )
    unreadable_df = materialize(unreadable_df).frame
    return (
        parsed_df.join(unreadable_df, "file", "left_anti")
        .unionByName(unreadable_df, allowMissingColumns=True)
        .drop("file")
    )


def read_geojson(
    spark: SparkSession,
    path: PathLike,
    properties: StructType | str,
    split_files: bool = False,
) -> DataFrame:
    """Read the features of all GeoJSON files at ``path``, with the declared properties as columns.

    An unreadable file fails the job; a property that is missing or cannot be cast to its type is null. Set
    ``split_files`` to read each file in parallel across multiple tasks.
    """
    columns = {
        field.name: feature_property(field.name).try_cast(field.dataType)
        for field in as_schema(properties)
    }
    parsed_df = (
        read_geojson_in_splits(spark, path, columns)
        if split_files
        else parse_geojson(read_files(spark, path), columns)
    )
    return fail_on_parse_errors(parsed_df).drop("published_at", "reason")
