"""Each operator applied to its whole table, in a folder that holds every table as ``<table>.parquet``.

Long results such as texts and token ids are reported by their digests, so that runs can be compared.
Models never learn from the ``held_out`` documents, on which they can be judged.
"""

import hashlib
import os
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tallywatch.llm.batches import make_sliced_udf, to_struct_array, with_struct_fields
from tallywatch.llm.bpe import BytePairCodec
from tallywatch.llm.language import fit_language_model, identify_language
from tallywatch.llm.main_text import extract_main_text
from tallywatch.llm.neighbours import build_index, search_index
from tallywatch.llm.ngram_model import fit_ngram_model, score_documents
from tallywatch.llm.packing import pack_documents
from tallywatch.llm.quality import apply_quality_rules
from tallywatch.llm.simhash import near_duplicate_groups
from tallywatch.llm.substrings import remove_repeated_passages
from tallywatch.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

PACKING_VOCABULARY = "byte_bpe_50k.json"
ROUND_TRIP_VOCABULARY = "word_bpe_49k.json"

TOXICITY_THRESHOLD = 0.5
QUERY_SAMPLE_INTERVAL = 20

# White space that is anything but one space.
_IRREGULAR_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the corpus."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Whether the CRC-32 of ``doc_id`` as text leaves the remainder ``fold``. A null id is never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page, and its length in code points."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    counts = "n_blocks", "n_template_blocks", "n_furniture_blocks"
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars"), *counts
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal, and the least id of its group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with the CRC-32 of its ids."""
    return pack_into_pieces(read_table(spark, folder, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def pack_into_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents packed into sequences, as one row per piece with its ``token_ids`` and their CRC-32."""
    sequences = pack_documents(
        docs, _load_codec(docs.sparkSession, tokenizer_dir, PACKING_VOCABULARY)
    )
    pieces = sequences.selectExpr("inline(pieces)", "sequence_id", "token_ids")
    pieces = pieces.withColumn(
        "token_ids", expr("substring(token_ids, 4 * int(offset) + 1, 4 * int(length))")
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to repeated passages, and the SHA-256 of the words that it keeps."""
    remains = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    kept_words = trim(regexp_replace(coalesce("text", lit("")), _IRREGULAR_SPACE, " "))
    return remains.select(
        "doc_id", "n_words", "n_removed", sha2(kept_words, 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability under an unpruned trigram model of six sevenths of the documents."""
    docs = read_table(spark, folder, "documents")
    unseen = held_out(folds=7, fold=2)
    model = fit_ngram_model(docs.filter(~unseen), min_count=1)
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    scores = score_documents(docs, model)
    return scores.select(
        "doc_id", unseen, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, the twenty others with the largest inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Each document's number of tokens, and the SHA-256 of its ids and of the text that they decode to."""
    codec = _load_codec(spark, tokenizer_dir, ROUND_TRIP_VOCABULARY)
    vocabulary = codec.vocabulary

    def summary(ids: pa.ListArray) -> pa.StructArray:
        return to_struct_array(
            n_tokens=ids.value_lengths().cast(pa.int64()),
            ids_sha256=_sha256(
                own.astype("<u4").tobytes()
                for own in ids.to_numpy(zero_copy_only=False)
            ),
            decoded_sha256=_sha256(
                vocabulary.value.decode(ids).cast(pa.binary()).to_pylist()
            ),
        )

    # Spark runs nested functions in one worker, so the ids are digested where they are made.
    summarise = make_sliced_udf(
        spark, summary, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_struct_fields(docs, summarise(codec.encode("text"))).drop("text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures, and whether it is kept."""
    judged = apply_quality_rules(read_table(spark, folder, "documents"))
    measures = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return judged.select("doc_id", *measures, "base_failed", "kept", "lost_chars")


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """A toxicity model of the labelled documents that are not held out."""
    return fit_toxicity(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "labels").filter(~held_out()),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, the verdict, and the number of toxic passages."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(), "score", predicted, size("passages").alias("n_passages")
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language and family, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    identified = identify_language(docs, fit_language_model(docs.filter(~held_out())))
    return identified.select("doc_id", held_out(), "lang_pred", "score", "family")


def _load_codec(
    spark: SparkSession, tokenizer_dir: str | None, name: str
) -> BytePairCodec:
    return BytePairCodec(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name
    )


def _sha256(contents: Iterable[bytes]) -> pa.Array:
    return pa.array([hashlib.sha256(content).hexdigest() for content in contents])
