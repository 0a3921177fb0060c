"""Queries that run each corpus operator with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url,
html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from askmill.llm import permutation_index
from askmill.llm.decontamination import find_contamination
from askmill.llm.files import resolve_tokenizer_path
from askmill.llm.jaccard_join import near_duplicate_components
from askmill.llm.language_id import fit_language_model, identify_languages
from askmill.llm.mixing import cyclic_weights, plan_mix
from askmill.llm.surrogates import replace_personal_data
from askmill.llm.token_counts import count_tokens, read_word_pieces
from askmill.llm.token_files import read_token_files, write_token_files
from askmill.llm.toxicity import fit_toxicity_model, score_toxicity
from askmill.llm.warc import read_warc, write_warc
from askmill.runtime import log
from askmill.sources.scratch import create_scratch_folder
from askmill.sources.tables import table_path

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.askmill.surrogates.secret"
_DEMO_SURROGATE_KEY = "public key for trial runs"

ID_TOKENIZER, END_ID = "word_bpe_49k.json", 2
PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7
NEIGHBOURS, QUERY_EVERY = 20, 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table))


def _is_held_out(num_folds: int, holdout_fold: int) -> Column:
    fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(holdout_fold)


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, using the key in ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set: anyone can test guesses at originals", SURROGATE_KEY_SETTING
        )
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, (key or _DEMO_SURROGATE_KEY).encode())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing benchmark passages, with the item and position of each match."""
    return find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and near-duplicate group."""
    return near_duplicate_components(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter for model evaluation."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    model = fit_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and find toxic passages, holding out a third for model evaluation."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    model = fit_toxicity_model(docs, read(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def pack_and_verify(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and checksum."""
    spark = docs.sparkSession
    folder = output_dir or create_scratch_folder(spark, "token-files")
    write_token_files(
        docs, folder, resolve_tokenizer_path(ID_TOKENIZER), END_ID, by_word=True
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed token ids and return per-document metadata."""
    return pack_and_verify(read(spark, data_dir, "documents"), output_dir)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    vectors = read(spark, data_dir, "embeddings")
    index = permutation_index.build_index(vectors)
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    depth = permutation_index.depth_for_recall(index, queries, NEIGHBOURS)
    log.info("Reranking %d vectors in each of %d shards", depth, index.shards)
    return permutation_index.search(index, queries, NEIGHBOURS, depth).drop("depth")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the word pieces, words and unknown words in each document."""
    pieces = read_word_pieces(resolve_tokenizer_path(PIECE_VOCABULARY_FILE))
    token_counts = count_tokens(read(spark, data_dir, "documents"), pieces)
    return token_counts.select("doc_id", "n_tokens", "n_words", "n_unknown")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and return per-record metadata."""
    folder = output_dir or create_scratch_folder(spark, "warc")
    write_warc(read(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation, with source weights cycling through 1, 2, 3."""
    docs = read(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs))
