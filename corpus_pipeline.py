"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns. Each result is materialized as Parquet and kept
until the next one is written, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from ledgerlake.llm.command_line import run_command
from ledgerlake.llm.decontamination import drop_contaminated
from ledgerlake.llm.jaccard_join import drop_near_duplicates
from ledgerlake.llm.language_id import fit_language_model, keep_known_languages
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.passages import remove_repeated_passages
from ledgerlake.llm.queries import (
    EOS_TOKEN_ID,
    LANGUAGE_VOCABULARY_FILE,
    TOKENIZER_FILE,
    load_corpus_table,
)
from ledgerlake.llm.tokenizing import resolve_tokenizer_path
from ledgerlake.runtime import materialize_and_clean_up


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose detected language is one of the corpus's language labels.

    Texts are dropped if they are null, contain no letters or are not mostly in any one of those
    languages. A document does not need its own label; if no document is labelled, every text that
    contains a letter is kept. IDs and duplicate rows do not affect the result.
    """
    return keep_known_languages(
        docs, fit_language_model(docs, resolve_tokenizer_path(LANGUAGE_VOCABULARY_FILE))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per cluster.

    Rows with a null ID or no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also appear in a document with a lower ID.

    Modified documents have ``n_chars`` recomputed, or are dropped if no text remains. All other
    rows pass through unchanged, including null or empty texts, null IDs and duplicate rows.
    """
    is_modified = size("passages") > 0
    updated_doc = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", n_chars)
    return (
        remove_repeated_passages(docs)
        .filter(~is_modified | col("text").rlike(r"(?U)\S"))
        .select(
            when(is_modified, updated_doc).otherwise(col("document")).alias("document")
        )
        .select("document.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, even with altered values.

    Null and empty texts are kept. IDs and duplicate rows do not affect the result.
    """
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and position in a 1,024-token sequence.

    A null or empty text yields only the EOS token. Duplicate rows and null IDs are packed as usual.
    ``packing.assemble_sequences`` turns the result into padded sequences.
    """
    chunks = pack_documents(docs, resolve_tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return load_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    run_command([run])
