"""Five-stage pipeline that converts raw documents into packed training tokens.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All but the last preserve their input columns. Each stage's output is materialized as Parquet,
so losing an executor never triggers recomputation of an earlier stage.

Every stage accepts empty input. Columns outside the ``documents`` schema are passed through
unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from askmill.llm.decontamination import drop_contaminated
from askmill.llm.frames import eager_shuffle_cleanup
from askmill.llm.jaccard_join import drop_near_duplicates
from askmill.llm.language_id import drop_rejected, fit_language_model
from askmill.llm.mixing import cyclic_weights, mix_sources
from askmill.llm.queries import pack_and_verify, read
from askmill.sources.scratch import materialize

TOKEN_FOLDER_SETTING = "spark.askmill.corpus.outputDir"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop documents in unknown languages.

    Null texts and texts without letters are dropped. A null ``lang`` alone does not drop a row.
    """
    return drop_rejected(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID per cluster.

    Texts without words are not clustered and are kept. Duplicate rows are kept once, and rows
    with a null ID are dropped.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table.

    Null or empty texts and uncontaminated duplicates are kept. Rows with a null ID are dropped.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to cyclic source weights of 1, 2, 3, preserving the total word count.

    Texts without words are dropped, and null is treated as a separate source. ``n_chars`` is
    recomputed because each source's last document may be truncated.
    """
    mixed_df = mix_sources(docs, cyclic_weights(docs))
    return mixed_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token files and return a listing of their contents.

    ``TOKEN_FOLDER_SETTING`` configures the output directory. If it is unset, the files last only
    for the application's lifetime. A null or empty text is encoded as just the end-of-text token.
    """
    return pack_and_verify(docs, spark.conf.get(TOKEN_FOLDER_SETTING, None))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("token_ids", pack_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output."""
    docs = read(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
