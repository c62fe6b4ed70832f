"""Queries that run the corpus operators with production settings on a data directory's tables."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, size

from ledgerlake.llm.decontamination import flag_contamination
from ledgerlake.llm.jaccard_join import cluster_near_duplicates
from ledgerlake.llm.language_id import fit_language_model, identify_languages
from ledgerlake.llm.neighbours import find_nearest_neighbours
from ledgerlake.llm.packing import split_documents, place_pieces
from ledgerlake.llm.passages import remove_repeated_passages
from ledgerlake.llm.site_templates import extract_main_text
from ledgerlake.llm.token_counts import count_tokens
from ledgerlake.llm.token_records import TokenRecords
from ledgerlake.llm.tokenizing import resolve_tokenizer_path
from ledgerlake.llm.url_filter import Rule, RuleTrie, apply_url_rules
from ledgerlake.runtime import new_shared_path
from ledgerlake.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
EOS_TOKEN_ID = 0
TOKEN_LIMIT = 512
N_NEIGHBOURS = 20
QUERY_STRIDE = 20
URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)
# DuckDB SQL equivalent of ``url_verdicts``.
URL_VERDICTS_SQL = (
    resources.files(__package__).joinpath("url_verdicts.sql").read_text("utf-8")
)


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load ``documents``, ``pages``, ``embeddings`` or ``benchmark`` with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(embeddings, queries, N_NEIGHBOURS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best-matching item."""
    documents = load_corpus_table(spark, data_dir, "documents")
    return flag_contamination(
        documents, load_corpus_table(spark, data_dir, "benchmark")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 512 tokens."""
    documents = load_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(
        documents, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in earlier documents; return each text and its removed passages."""
    deduplicated = remove_repeated_passages(
        load_corpus_table(spark, data_dir, "documents")
    )
    n_removed = coalesce(length("document.text") - length("text"), lit(0)).cast("long")
    return deduplicated.select(
        "document.doc_id",
        "text",
        n_removed.alias("n_removed_chars"),
        size("passages").alias("n_passages"),
        "passages",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count (Jaccard threshold 0.8, 5-word shingles)."""
    return cluster_near_duplicates(load_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    rules = RuleTrie(map(Rule.parse, URL_RULES))
    return apply_url_rules(load_corpus_table(spark, data_dir, "pages"), rules)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return extract_main_text(load_corpus_table(spark, data_dir, "pages"))


def stored_token_records(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token records, and read back each record's position and checksum."""
    records = TokenRecords(spark, new_shared_path(spark, "token-records"))
    documents = load_corpus_table(spark, data_dir, "documents")
    records.write(
        documents, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir), EOS_TOKEN_ID
    )
    return records.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    documents = load_corpus_table(spark, data_dir, "documents")
    pieces = split_documents(
        documents, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir), EOS_TOKEN_ID
    )
    return place_pieces(pieces, digest=crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    documents = load_corpus_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    vocabulary_path = resolve_tokenizer_path(LANGUAGE_VOCABULARY_FILE, tokenizer_dir)
    model = fit_language_model(documents.filter(~held_out), vocabulary_path)
    predictions = identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
