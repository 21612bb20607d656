"""Corpus processing jobs over a data directory with ``documents``, ``labels`` and ``embeddings`` tables.

Each classifier excludes one fold of the documents from training and flags those rows as ``held_out``, so its accuracy
can be evaluated directly from the job's output.
"""

import os
from collections.abc import Mapping
from pathlib import Path
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from islario.functions.columns import double_array_literal
from islario.llm.corpus import read_documents, read_table
from islario.llm.exact_dedup import find_duplicate_groups
from islario.llm.jaccard import NearDuplicateDetector
from islario.llm.language import identify_languages, train_language_model
from islario.llm.licenses import scan_licenses
from islario.llm.merkle import audit_corpus, build_manifest
from islario.llm.mixing import build_mixture_schedule, compute_temperature_weights
from islario.llm.packing import (
    DEFAULT_CAPACITY,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from islario.llm.pieces import decode_pieces, encode_pieces, ids_sha256
from islario.llm.quality import QualityModel, score_quality, train_quality_model
from islario.llm.repeats import remove_repeats
from islario.llm.supervised import select_binary_labels, in_fold
from islario.llm.token_ids import load_encoder
from islario.llm.top_k import quantise, top_k
from islario.llm.toxicity import score_toxicity, train_dictionaries
from islario.llm.whitening import (
    Whitening,
    fit_whitening,
    identity_error,
    with_deviation,
)
from islario.runtime.location import PathLike
from islario.runtime.scratch import materialize
from islario.sources.inputs import load_input

DECISION_THRESHOLD = 0.3

# (number of folds, index of the held-out fold) for each classifier.
_LANGUAGE_FOLD = (4, 2)
_QUALITY_FOLD = (5, 0)
_TOXICITY_FOLD = (4, 2)


def read_sentencepiece_model(path: str = "") -> bytes:
    """Read a local SentencePiece model file, defaulting to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    return Path(
        path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    ).read_bytes()


def read_tokenizer(path: str = "") -> str:
    """Read a local tokenizer JSON file, defaulting to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    return Path(path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").read_text(
        "utf-8"
    )


def _read_training_labels(
    spark: SparkSession, data_dir: PathLike, column: str, held_out: Column
) -> DataFrame:
    return select_binary_labels(
        read_table(spark, data_dir, "labels").filter(~held_out), column
    )


def _select_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def build_quality_model(docs: DataFrame, data_dir: PathLike) -> QualityModel:
    """Train the quality classifier on the ``docs`` labelled in ``data_dir``, excluding the held-out fold."""
    return train_quality_model(
        docs,
        _read_training_labels(
            docs.sparkSession, data_dir, "quality", in_fold(*_QUALITY_FOLD)
        ),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: PathLike, *, model_path: str = ""
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    model = read_sentencepiece_model(model_path)
    return decode_pieces(
        encode_pieces(read_documents(spark, data_dir), model), model
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Predict each document's language with a model trained on the ``lang`` labels of a 75% training split."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*_LANGUAGE_FOLD)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(
    spark: SparkSession, data_dir: PathLike, *, min_length: int = 200
) -> DataFrame:
    """Remove repeats of at least ``min_length`` bytes; return per-document stats and a digest of the remaining text."""
    return remove_repeats(read_documents(spark, data_dir), min_length).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_scan(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Scan each document for license names and notices."""
    return scan_licenses(read_documents(spark, data_dir))


def near_duplicate_components(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    threshold: float = 0.75,
    shingle_words: int = 5,
) -> DataFrame:
    """Group near duplicates into connected components, linking pairs with Jaccard similarity >= ``threshold``."""
    return NearDuplicateDetector(threshold, shingle_words).components(
        read_documents(spark, data_dir)
    )


def quality_scores(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Score how likely each document is to be high quality."""
    docs = read_documents(spark, data_dir)
    return _select_predictions(
        score_quality(docs, build_quality_model(docs, data_dir)),
        in_fold(*_QUALITY_FOLD),
    )


def toxicity_scores(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Score how likely each document is to be toxic."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*_TOXICITY_FOLD)
    labels = _read_training_labels(spark, data_dir, "toxic", held_out)
    return _select_predictions(
        score_toxicity(docs, train_dictionaries(docs, labels), labels), held_out
    )


def exact_copies(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    return find_duplicate_groups(read_documents(spark, data_dir))


def nearest_vectors(
    spark: SparkSession, data_dir: PathLike, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is divisible by ``query_every``."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def source_mixture(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    weights: Mapping[str, int] = MappingProxyType({}),
    others_weight: int = 0,
    block_size: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a schedule that evenly interleaves the sources at their target weights.

    ``weights`` maps sources to integer weights, and all unlisted sources share ``others_weight``. Without
    ``weights``, the targets are derived from source sizes, with oversized sources downweighted.
    """
    docs = read_documents(spark, data_dir)
    target_weights = (
        {**weights, None: others_weight}
        if weights
        else compute_temperature_weights(docs)
    )
    return build_mixture_schedule(docs, target_weights, block_size, seed)


def whitened_embeddings(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    components: int = 8,
    scale: int = 1024,
    offset: int = 100_000,
) -> DataFrame:
    """Quantise valid embeddings to ``floor(scale * x) + offset`` and project them onto the top whitened components.

    Returns one row per embedding and component. Each row also has the vector count ``n``, the vector's exact
    ``deviation``, the ``explained`` variance ratio of the ``component``, and the ``identity_error`` of the whole
    result. Rows with a null or duplicate id are treated like any other row.
    """
    quantised = quantise(read_table(spark, data_dir, "embeddings"), scale)
    shifted = F.transform(
        "vector", lambda x: F.coalesce(F.try_add(x, F.lit(offset)), x)
    )
    vectors = materialize(quantised.withColumn("vector", shifted)).frame
    whitening = fit_whitening(vectors, components)
    whitened = with_deviation(vectors).select(
        "vec_id", "n", "deviation", whitening.apply("vector").alias("all")
    )
    return whitened.select(
        "vec_id", "n", "deviation", F.posexplode("all").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        double_array_literal(whitening.explained)
        .cast("array<double>")[F.col("at")]
        .alias("explained"),
        F.lit(identity_error(vectors, whitening)).alias("identity_error"),
    )


def whitened_vectors(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    components: int = 8,
    model: str = "",
    extend: bool = False,
    save_model: str = "",
) -> DataFrame:
    """Whiten the ``embedding`` column, setting invalid embeddings to null and preserving all rows and columns.

    By default the whitening is fitted on the table; pass ``save_model`` to save it. A saved ``model`` is applied
    unchanged, as required for queries against an index. With ``extend``, it is first updated incrementally with the
    table as a new batch.
    """
    if extend and not model:
        raise ValueError("Name the model to extend")
    embeddings = read_table(spark, data_dir, "embeddings")
    whitening = Whitening.load(spark, model) if model else None
    if extend or not model:
        whitening = fit_whitening(
            embeddings, components, "embedding", earlier=whitening
        )
    if save_model:
        whitening.save(spark, save_model)
    return embeddings.withColumn("embedding", whitening.apply("embedding"))


def document_manifest(
    spark: SparkSession, data_dir: PathLike, *, group_by: str = "lang"
) -> DataFrame:
    """Build a manifest with the corpus's Merkle root and each document's digest and inclusion proof."""
    return build_manifest(read_documents(spark, data_dir), group_by=group_by)


def manifest_audit(
    spark: SparkSession, data_dir: PathLike, *, manifest: str = "", root: str = ""
) -> DataFrame:
    """Verify each document against the ``document_manifest`` output at ``manifest`` and its trusted ``root``."""
    if not (manifest and root):
        raise ValueError(
            "An audit needs the stored manifest and, from a source that you trust, its root"
        )
    return audit_corpus(
        read_documents(spark, data_dir),
        load_input(spark.read.format("parquet"), manifest),
        root,
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    tokenizer_path: str = "",
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """Pack document pieces into sequences of ``capacity`` tokens and return each piece's placement and checksum."""
    pieces = split_into_pieces(
        read_documents(spark, data_dir),
        load_encoder(read_tokenizer(tokenizer_path)),
        capacity,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def training_sequences(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    tokenizer_path: str = "",
    capacity: int = DEFAULT_CAPACITY,
    seed: int = 0,
) -> DataFrame:
    """Build the packed training sequences, with their token ids and the position of each document piece.

    Sequences are numbered in a pseudo-random order determined by ``seed``, so train in ascending ``sequence_id`` order.
    """
    pieces = split_into_pieces(
        read_documents(spark, data_dir),
        load_encoder(read_tokenizer(tokenizer_path)),
        capacity,
    )
    return assemble_sequences(pack_pieces(pieces, capacity, seed))
