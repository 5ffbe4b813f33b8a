"""Corpus preprocessing from raw documents to token ids: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve the
document schema. Every stage processes long texts without truncation, returns empty output for empty input, and passes
extra columns through unchanged unless they collide with an output column of the last stage.
"""

import argparse
import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.llm.decontamination import drop_contaminated
from rentloom.llm.inputs import read_benchmark, read_documents
from rentloom.llm.jaccard import drop_near_duplicates
from rentloom.llm.piece_digests import with_round_trip
from rentloom.llm.pieces import Tokenizer
from rentloom.llm.pii import redact, train_tagger
from rentloom.llm.pii_examples import generate_synthetic_examples
from rentloom.llm.quality import drop_low_quality
from rentloom.session import create_session, apply_codegen_limits
from rentloom.sources.tables import compute_tables_fingerprint
from rentloom.storage import files
from rentloom.storage.scratch import create_scratch_folder, scratch_scope

log = logging.getLogger(__name__)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, very short, repetitive or atypical of their language. Duplicate rows are treated alike."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and duplicate rows, keeping the smallest id in each group.

    Ties on id are broken by text order. Null texts, empty texts and rows with a null id never count as duplicates.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and empty texts are kept.

    Duplicate rows are treated alike.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null texts stay null.

    Duplicate rows are preserved, and overlapping spans use the first span's placeholder.
    """
    return redact(docs, train_tagger(generate_synthetic_examples(spark))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, plus digests of the ids and the decoded text.

    Null texts are treated as empty, and duplicate rows are preserved.
    """
    return with_round_trip(docs, Tokenizer(spark)).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact_personal_data),
    ("sentencepiece", encode_documents),
]


def _stored(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> str:
    """Return the path of a stage's completed output. If there is none, write a new attempt alongside any incomplete ones."""
    for attempt in files.list_folder_entries(spark, folder):
        if files.is_write_complete(spark, path := f"{folder}/{attempt}"):
            return path
    path = f"{folder}/{uuid.uuid4().hex}"
    with scratch_scope(), apply_codegen_limits(spark):
        build().write.parquet(path)
    return path


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents, checkpointing each stage's output to Parquet.

    A stage's intermediate tables are released as soon as it finishes. By default, outputs live in the shared scratch
    folder until the application ends. With ``output_dir`` they persist, and a later run on the same input files resumes
    after the last completed stage. Use a new directory after changing a stage or the tokenizer.
    """
    if output_dir is None:
        folder = create_scratch_folder(spark)
    else:
        folder = f"{output_dir}/corpus-{compute_tables_fingerprint(spark, sf_dir, ['documents', 'benchmark'])}"
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = _stored(spark, f"{folder}/{name}", partial(stage, spark, docs, sf_dir))
        docs = spark.read.parquet(path)
        if log.isEnabledFor(logging.INFO):
            log.info("%s: %d documents in %s", name, docs.count(), path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, logging each stage's document count and output path."""
    parser = argparse.ArgumentParser(description="From raw documents to token ids.")
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="folder for the results of the stages"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    run(create_session("corpus pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
