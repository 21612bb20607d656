"""Convert raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the last return the
retained documents with all columns unchanged, including extra ones. Every stage accepts an empty DataFrame.
"""

import argparse
import json
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from islario.llm.corpus import read_documents
from islario.llm.exact_dedup import drop_exact_duplicates
from islario.llm.jaccard import NearDuplicateDetector
from islario.llm.jobs import (
    DECISION_THRESHOLD,
    build_quality_model,
    read_sentencepiece_model,
)
from islario.llm.mixing import mix_sources, compute_temperature_weights
from islario.llm.pieces import encode_pieces
from islario.llm.quality import filter_by_quality
from islario.operators.ordering import number_rows_in_file_order
from islario.runtime.location import Location
from islario.runtime.scratch import materialize, new_scratch_folder, workspace
from islario.runtime.session import build_session, shuffles_released
from islario.sinks.results import write_result

# Integer target weights by source. The None key holds the combined weight of all unlisted sources.
Targets = Mapping[str | None, int] | None


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Null text is treated as empty."""
    return filter_by_quality(
        docs,
        build_quality_model(read_documents(spark, sf_dir), sf_dir),
        DECISION_THRESHOLD,
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Null and blank texts form a single group."""
    return drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster. Texts without words are always kept."""
    return NearDuplicateDetector(threshold=0.75, shingle_words=5).drop(docs)


def mix_to_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str, weights: Targets = None
) -> DataFrame:
    """Interleave sources by target ``weights`` until a listed source is exhausted. Duplicate rows count once.

    The default weights are proportional to the square root of each source's size. This downsamples large sources
    and fully retains any source with at most 10% of the rows. Null is treated as its own source.
    """
    return mix_sources(docs, weights or compute_temperature_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, SentencePiece ``ids`` and ``n_tokens`` (0 for null or empty text).

    ``position`` is the zero-based row index in file order, so sorting by it reproduces the source mixing order.
    """
    numbered = number_rows_in_file_order(docs.select("doc_id", "text"), "position")
    encoded = encode_pieces(
        numbered, read_sentencepiece_model(), numbered_by="position"
    )
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "position"
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("piece_encoding", encode_tokens),
]


def _build_stages(
    weights: Targets,
) -> list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]]:
    return [
        (name, partial(stage, weights=weights) if stage is mix_to_weights else stage)
        for name, stage in STAGES
    ]


def run(spark: SparkSession, sf_dir: str, weights: Targets = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in shared scratch storage."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = new_scratch_folder(spark)
    current = None
    for _, stage in _build_stages(weights):
        with workspace(spark):
            previous, current = current, materialize(
                stage(spark, docs, sf_dir), within=scratch_dir
            )
        if previous:
            previous.release()
        docs = current.frame
    return docs


def run_resumable(
    spark: SparkSession, sf_dir: str, output_dir: str, weights: Targets = None
) -> dict[str, DataFrame]:
    """Write each stage's output to ``output_dir`` under the stage name, and return all outputs by name.

    Outputs are written atomically and existing ones are not recomputed. Repeating the call therefore resumes an
    interrupted run, and changed documents require a new ``output_dir``. An ``output_dir`` created for another data
    directory or with different ``weights`` is rejected.
    """
    docs = read_documents(spark, sf_dir)
    output = Location(spark, output_dir)
    run_key = Location(spark, sf_dir).path + (
        f" at the weights {sorted(weights.items(), key=repr)}" if weights else ""
    )
    marker_file = output / "_source.json"
    if not output.children():
        marker_file.create_json(run_key)
    if not marker_file.exists() or marker_file.read_json() != run_key:
        raise FileExistsError(
            f"{output} is neither empty nor an earlier run over {run_key}"
        )
    tables = {}
    for name, stage in _build_stages(weights):
        if not (output / name).exists():
            with workspace(spark), shuffles_released(spark):
                write_result(stage(spark, docs, sf_dir), output / name)
        tables[name] = docs = spark.read.parquet(str(output / name))
    return tables


def main() -> None:
    """Run or resume the pipeline from the command line and print the document count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir",
        help="folder for the stages' tables: a new one, or that of a stopped run",
    )
    parser.add_argument(
        "--weights",
        type=json.loads,
        metavar="JSON",
        help="whole-number target weights by source",
    )
    parser.add_argument(
        "--others-weight",
        type=int,
        default=0,
        help="shared by the sources that --weights leaves out",
    )
    args = parser.parse_args()
    weights = {**args.weights, None: args.others_weight} if args.weights else None
    for name, table in run_resumable(
        build_session(), args.data_dir, args.output_dir, weights
    ).items():
        print(f"{name}: {table.count()} documents")


if __name__ == "__main__":
    main()
