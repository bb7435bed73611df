"""From raw documents to a tokenized training mix: toxicity, exact and near copies, source weights, token ids.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the corpus tables. All but the last
preserve their input columns, regardless of name. Every stage treats null text as empty, processes long texts
without truncation, passes through nulls in other columns, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm import exact_dedup, mixing, simhash, tokenizer, toxicity
from gridmetrics.llm.corpus import Corpus
from gridmetrics.llm.labelled import held_out
from gridmetrics.llm.piece_model import load_model
from gridmetrics.llm.queries import SOURCE_WEIGHTS
from gridmetrics.llm.staging import StagedTable
from gridmetrics.session import build_session, write_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the corpus labels. Duplicate rows get the same result."""
    corpus = Corpus(spark, sf_dir)
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(corpus.documents, corpus.labels.filter(~held_out()))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row: the longest text, then the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash cluster (4-word shingles, Hamming distance up to 4)."""
    return simhash.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to round-robin weights 5, 2 and 1. Each row appears zero to three times and keeps its id."""
    return mixing.build_mixed_corpus(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``ids``, ``round_trip`` and ``n_tokens`` per row, including duplicates."""
    return tokenizer.encode(docs, load_model(), verify=True).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is staged in the shared directory and read back."""
    docs = Corpus(spark, sf_dir).documents
    previous_table = None
    for _, stage in STAGES:
        staged_table = StagedTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.discard()
        docs = staged_table.rows
        previous_table = staged_table
    return docs


def main() -> None:
    """Run the pipeline on the directory given on the command line and write the tokens to Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the token ids")
    args = parser.parse_args()
    write_parquet(run(build_session("corpus pipeline"), args.corpus), args.output)


if __name__ == "__main__":
    main()
