"""Clean, filter, deduplicate and pack raw documents into training sequences.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the corpus
tables. All stages except the last preserve the input columns, regardless of column names or null values.
Every stage processes texts without truncation and returns an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=<shared dir> corpus_pipeline.py <corpus dir> <new output dir>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tallywatch.llm.quality import apply_quality_rules
from tallywatch.llm.queries import (
    TOXICITY_THRESHOLD,
    pack_into_pieces,
    read_table,
    toxicity_model,
)
from tallywatch.llm.simhash import drop_near_duplicates
from tallywatch.llm.substrings import remove_repeated_passages
from tallywatch.llm.toxicity import score_toxicity
from tallywatch.scratch import materialize, scratch_removed_after
from tallywatch.session import build_session


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that fail a quality rule and filter out rejected documents.

    Null and empty texts are rejected. Duplicate rows are either all kept or all dropped.
    """
    return _replace_text(
        apply_quality_rules(_nest_original_row(docs)).filter("kept"), "clean_text"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic by a model trained on the corpus's labelled documents.

    A score equal to the threshold counts as toxic. Null and empty texts are kept, and duplicate rows are
    either all kept or all dropped.
    """
    scored_df = score_toxicity(_nest_original_row(docs), toxicity_model(spark, sf_dir))
    return scored_df.filter(col("score") < TOXICITY_THRESHOLD).select("original.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Duplicate rows collapse to one row, as do all null and empty texts. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that still occur more than once.

    No rows are dropped: a document that loses all its words, as duplicate rows do, is kept with empty text.
    Null texts remain null.
    """
    return _replace_text(
        remove_repeated_passages(_nest_original_row(docs, with_text=False)), "text"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a training sequence.

    A null or empty text yields one piece containing only the end token id. Rows with null or duplicate ids
    are all packed.
    """
    return pack_into_pieces(docs)


STAGES = [
    ("quality_rules", clean_lines),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("substring_dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name).rows
    return docs


def main() -> None:
    """Run the pipeline from the command line, then clean up its intermediate results."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args, spark = parser.parse_args(), build_session()
    with scratch_removed_after(spark):
        run(spark, args.corpus).write.parquet(args.output)


def _nest_original_row(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Select the text and nest the row in an ``original`` struct, so operators cannot overwrite input columns."""
    original_row = struct("*") if with_text else struct("*").withField("text", lit(""))
    return docs.select("text", original_row.alias("original"))


def _replace_text(df: DataFrame, text_col: str) -> DataFrame:
    """Unnest the original rows, replacing their text with ``text_col`` and updating ``n_chars`` if present."""
    original_schema = df.schema["original"].dataType
    updated_row = col("original").withField("text", col(text_col))
    if "n_chars" in original_schema.names:
        updated_row = updated_row.withField(
            "n_chars", length(text_col).cast(original_schema["n_chars"].dataType)
        )
    return df.select(updated_row.alias("changed")).select("changed.*")


if __name__ == "__main__":
    main()
