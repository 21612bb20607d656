"""Exact deduplication by chunk recipes, in native expressions only.

A text is cut where its content says so, and each chunk is named by a short identifier. The distinct chunks cross one
shuffle, which proves on their bytes that no identifier names two of them. From then on a text is its *recipe*, the
ordered list of its identifiers, and only recipes are grouped and joined.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from islario.functions.columns import with_pushdown_barrier
from islario.llm.corpus import (
    ROW_KEY,
    select_documents_by_key,
    row_key,
    doc_id_sort_fields,
    text_or_empty,
)
from islario.operators.joins import join_aggregate
from islario.runtime.scratch import materialize
from islario.runtime.session import shuffles_released

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_MIN_CHUNK, _MAX_CHUNK = 512, 4096
_SHA256_HEX_LENGTH = 64


def remove_whitespace(text: Column) -> Column:
    """Delete every ASCII white-space character."""
    for character in _ASCII_WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text


def _chunk_boundary_pattern(members: int) -> str:
    """A pattern of four bytes, each from its own pseudo-random set of about so many ``members``."""
    sets = [
        [
            b
            for b in range(256)
            if hashlib.sha256(bytes([place, b])).digest()[0] < members
        ]
        for place in range(4)
    ]
    return "".join(
        "[" + "".join(f"\\x{byte:02x}" for byte in own) + "]" for own in sets
    )


def split_content_defined_chunks(text: Column) -> Column:
    """Cut the text's UTF-8 bytes, shown as one character each, after the first landmark past the least chunk size.

    One position in 256 is a landmark; where none is in reach, a weaker one that fits one in 16 does. Cuts depend on
    nearby bytes only, so texts that share a long passage share most of its chunks.
    """
    slack = _MAX_CHUNK - _MIN_CHUNK
    strong, weak = (
        f".{{0,{slack - 4}}}?{_chunk_boundary_pattern(members)}"
        for members in (64, 128)
    )
    pattern = f"(?s).{{1,{_MIN_CHUNK}}}(?:{strong}|{weak}|.{{0,{slack}}})"
    return F.regexp_extract_all(
        F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(pattern), 0
    )


def _chunk_id(chunk: Column, digits: int) -> Column:
    return F.substring(F.sha2(chunk, 256), 1, digits)


def _find_collision_free_id_length(texts: DataFrame, digits: int) -> int:
    """The first length of identifier, doubling from ``digits``, that tells all different chunks apart."""
    chunks = texts.select(
        F.explode(split_content_defined_chunks(F.col("text"))).alias("chunk")
    ).distinct()
    with shuffles_released(texts.sparkSession):
        while (
            chunks.groupBy(_chunk_id(F.col("chunk"), digits))
            .count()
            .filter("count > 1")
            .count()
        ):
            if digits >= _SHA256_HEX_LENGTH:
                raise RuntimeError("Two different chunks have the same SHA-256 digest")
            digits *= 2
    return digits


def _find_keyed_duplicate_groups(docs: DataFrame, id_digits: int) -> DataFrame:
    normalised = with_pushdown_barrier(remove_whitespace(text_or_empty())).alias("text")
    texts = docs.select(
        "doc_id", *row_key(), F.length(text_or_empty()).alias("n_chars"), normalised
    )
    digits = _find_collision_free_id_length(texts, id_digits)
    recipe = F.array_join(
        F.transform(
            split_content_defined_chunks(F.col("text")),
            lambda chunk: _chunk_id(chunk, digits),
        ),
        "",
    )
    described = texts.withColumns(
        {"recipe": F.unhex(recipe), "text_sha256": F.sha2("text", 256)}
    ).drop("text")
    recipes = materialize(described).with_row_hash("row")

    preference = F.struct(
        (-F.col("n_chars")).alias("shortness"), *doc_id_sort_fields(), "_hash", "row"
    )
    groups = recipes.groupBy("recipe").agg(
        F.min(preference).alias("keeper"), F.count("*").alias("group_size")
    )
    return join_aggregate(recipes, groups, ["recipe"]).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row = keeper.row AS kept",
        "text_sha256",
        *ROW_KEY,
    )


def find_duplicate_groups(docs: DataFrame, id_digits: int = 32) -> DataFrame:
    """Each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its normalised text.

    Texts are equal if they are identical without ASCII white space; null, empty and blank texts are one group. The
    row with the most characters stays, then the smallest id, a null id last. Repeated rows all count, and exactly
    one row of a group is ``kept``. Identifiers start with ``id_digits`` hex digits and grow if two chunks clash. An
    empty table gives no rows.
    """
    return _find_keyed_duplicate_groups(docs, id_digits).drop(*ROW_KEY)


def drop_exact_duplicates(docs: DataFrame, id_digits: int = 32) -> DataFrame:
    """The documents that ``copy_groups`` keeps, with all their columns."""
    return select_documents_by_key(
        docs,
        _find_keyed_duplicate_groups(docs, id_digits).filter("kept").select(*ROW_KEY),
    )
