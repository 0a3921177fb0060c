"""Convert ``text`` to sparse feature vectors using a vocabulary or feature hashing."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    IDF,
    CountVectorizerModel,
    ElementwiseProduct,
    HashingTF,
    VectorAssembler,
    VectorSizeHint,
)
from pyspark.ml.linalg import DenseVector, VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, from_json, lit, transform
from pyspark.sql.types import StructField, StructType

from askmill.functions.text import remove_stop_words
from askmill.functions.vectors import explode_vector, vector_to_struct
from askmill.models.kernels.sparse import (
    PACKED_COUNTS_SCHEMA,
    counted_terms,
    packed_terms,
    term_tallies,
)
from askmill.operators.sampling import get_train_split
from askmill.operators.terms import (
    build_vocabulary,
    to_token_lines,
    select_vocabulary,
    merge_term_frequencies,
    get_tokens_column,
)
from askmill.settings import CLASSIFIER_VOCABULARY, REGRESSION_BUCKETS, VocabularyLimits
from askmill.sources.scratch import materialize

# Never matches a token. Used for an empty vocabulary, since MLlib needs at least one feature.
_PLACEHOLDER_TERM = " "

_TERM_COUNTS_SCHEMA = "term string, total_count bigint, doc_count bigint"


class Fitted(NamedTuple):
    """A fitted pipeline and its transformed examples.

    Keeping both lets the next stage be fitted without tokenizing the examples again.
    """

    model: PipelineModel
    rows: DataFrame

    def then(self, *stages: Transformer) -> "Fitted":
        """Append fitted stages to the pipeline and apply them to its output."""
        model = PipelineModel([*self.model.stages, *stages])
        return Fitted(model, PipelineModel(list(stages)).transform(self.rows))


class TermExtractor(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that adds ``terms``: the tokens of ``text`` with stop words removed."""

    stopWords = Param(
        Params._dummy(), "stopWords", "words to drop", TypeConverters.toListString
    )

    def __init__(self, stop_words: Sequence[str] = ()) -> None:
        super().__init__()
        self.set(self.stopWords, list(stop_words))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = get_tokens_column(dataset)
        if stop_words := self.getOrDefault(self.stopWords):
            terms = remove_stop_words(terms, stop_words)
        return dataset.withColumn("terms", terms)


@dataclass(frozen=True)
class Vocabulary:
    """A fitted vocabulary. It is part of a model, with a size bounded by ``VocabularyLimits``."""

    table: DataFrame
    terms: list[str]
    idf: list[float]
    token_count: int

    @classmethod
    def of(cls, vocab_df: DataFrame) -> "Vocabulary":
        """Collect the result of ``operators.terms.select_vocabulary`` into a vocabulary."""
        rows = vocab_df.toArrow().sort_by("term_index")
        table = broadcast(vocab_df.sparkSession.createDataFrame(rows, vocab_df.schema))
        token_count = sum(rows["total_count"].to_pylist())
        return cls(
            table, rows["term"].to_pylist(), rows["idf"].to_pylist(), token_count
        )

    @classmethod
    def fit(
        cls, documents: DataFrame, stop_words: Sequence[str], limits: VocabularyLimits
    ) -> "Vocabulary":
        """Learn the vocabulary of ``documents``."""
        return cls.of(build_vocabulary(documents, stop_words, limits))

    @classmethod
    def fit_in_batches(
        cls, documents: DataFrame, stop_words: Sequence[str], limits: VocabularyLimits
    ) -> "Vocabulary":
        """Like :meth:`fit`, but count terms per Arrow batch to avoid creating a row per token."""
        lines = to_token_lines(documents).select("token_line")
        partial_counts = lines.mapInArrow(term_tallies, _TERM_COUNTS_SCHEMA)
        return cls.of(
            select_vocabulary(
                merge_term_frequencies(partial_counts, stop_words), limits
            )
        )

    def counting_stages(self) -> list[Transformer]:
        """Build the stages that add ``counts``, ignoring out-of-vocabulary terms such as stop words."""
        # CountVectorizerModel.from_vocabulary sends terms one by one, which takes seconds.
        jvm = self.table.sparkSession._jvm
        joined = "\t".join(self.terms or [_PLACEHOLDER_TERM])
        terms = jvm.java.util.regex.Pattern.compile("\t").split(joined, -1)
        vectorizer = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(terms)
        )
        return [TermExtractor(), vectorizer.setInputCol("terms").setOutputCol("counts")]


def get_vocabulary_terms(vectorizer: CountVectorizerModel) -> list[str]:
    """Return the vectorizer's vocabulary in feature index order."""
    return [term for term in vectorizer.vocabulary if term != _PLACEHOLDER_TERM]


def count_vectors(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with ``counts``, a sparse vector of vocabulary term counts."""
    vectorized = PipelineModel(vocabulary.counting_stages()).transform(documents)
    return vectorized.drop("text", "tokens", "terms")


def store_count_vectors(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the :func:`count_vectors` of a corpus in Arrow batches and materialize them."""
    lines = to_token_lines(documents)
    schema = StructType(
        [*lines.drop("token_line").schema, StructField("counts", VectorUDT())]
    )
    count_terms = partial(counted_terms, vocabulary.terms or [_PLACEHOLDER_TERM])
    return materialize(lines.mapInArrow(count_terms, schema), "counts")


def store_packed_counts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like :func:`store_count_vectors`, but store a packed ``vector`` and its sum, ``term_count``."""
    lines = to_token_lines(documents)
    count_fields = StructType.fromDDL(f"{PACKED_COUNTS_SCHEMA}, term_count bigint")
    schema = StructType([*lines.drop("token_line").schema, *count_fields])
    return materialize(
        lines.mapInArrow(partial(packed_terms, vocabulary.terms), schema), "counts"
    )


def distinct_terms(vectorized: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``counts`` with ``tokens``, the document's distinct vocabulary terms."""
    # A JSON string is sent to the JVM in one call; a list would be sent term by term.
    terms = from_json(lit(json.dumps(vocabulary.terms)), "array<string>")
    tokens = transform(
        vector_to_struct(col("counts"))["indices"], lambda index: terms[index]
    )
    return vectorized.withColumn("tokens", tokens).drop("counts")


def term_counts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return :func:`count_vectors` in long format: ``id``, ``count`` and the vocabulary columns."""
    entries = explode_vector(col("counts")).alias("term_index", "count")
    counts = count_vectors(documents, vocabulary).select("id", entries)
    joined = counts.join(vocabulary.table, "term_index")
    return joined.withColumn("count", col("count").cast("int"))


def tf_idf(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(id, term, tf, weight)``, where ``weight`` is the unnormalised TF-IDF."""
    tf = col("count")
    return term_counts(documents, vocabulary).select(
        "id", "term", tf.alias("tf"), (tf * col("idf")).alias("weight")
    )


def _hashing_stages(
    stop_words: Sequence[str], buckets: int, output_col: str
) -> list[Transformer]:
    hashing_tf = HashingTF(inputCol="terms", outputCol=output_col, numFeatures=buckets)
    return [TermExtractor(stop_words), hashing_tf]


def hashed_term_counts(
    documents: DataFrame, stop_words: Sequence[str], buckets: int = REGRESSION_BUCKETS
) -> DataFrame:
    """Return ``(id, bucket, count)``: term counts per MurmurHash3 bucket. Requires no shuffle."""
    hashed = PipelineModel(_hashing_stages(stop_words, buckets, "counts")).transform(
        documents
    )
    counts = hashed.select("id", explode_vector(col("counts")).alias("bucket", "count"))
    return counts.withColumn("count", col("count").cast("int"))


def feature_rows(featurized: DataFrame) -> DataFrame:
    """Return ``(id, feature_index, value)`` for the non-zero entries of ``features``."""
    entries = explode_vector(col("features")).alias("feature_index", "value")
    return featurized.select("id", entries).filter(col("value") != 0)


def _select_training_rows(examples: DataFrame) -> DataFrame:
    """Return the training rows, or all rows if there is no ``split`` column."""
    return get_train_split(examples) if "split" in examples.columns else examples


def _materialize_counts(stages: list[Transformer], examples: DataFrame) -> Fitted:
    """Apply ``stages`` and materialize the result, with ``counts`` in place of the text."""
    model = PipelineModel(stages)
    passthrough_cols = examples.drop("text", "tokens", "token_line").columns
    rows = model.transform(examples).select(*passthrough_cols, "counts")
    # An assembled vector's metadata lists every feature and would be serialized with every later task.
    return Fitted(model, materialize(rows.withMetadata("counts", {}), "counts"))


def _build_weighting_stage(weights: Sequence[float]) -> Transformer:
    scaling_vector = DenseVector(weights)
    return ElementwiseProduct(
        scalingVec=scaling_vector, inputCol="counts", outputCol="features"
    )


def fit_vocabulary_features(
    examples: DataFrame,
    stop_words: Sequence[str],
    limits: VocabularyLimits = CLASSIFIER_VOCABULARY,
) -> Fitted:
    """Fit vocabulary-based TF-IDF ``features``. Held-out rows are excluded from the fit."""
    vocabulary = Vocabulary.fit_in_batches(
        _select_training_rows(examples), stop_words, limits
    )
    vectorizer = PipelineModel(vocabulary.counting_stages())
    vectorized = Fitted(vectorizer, store_count_vectors(examples, vocabulary))
    return vectorized.then(_build_weighting_stage(vocabulary.idf or [0.0]))


def _hashed_counts(
    examples: DataFrame, stop_words: Sequence[str], buckets: int, append: Sequence[str]
) -> Fitted:
    stages = _hashing_stages(stop_words, buckets, "hashed" if append else "counts")
    if append:
        stages += [
            VectorSizeHint(inputCol="hashed", size=buckets, handleInvalid="optimistic"),
            VectorAssembler(inputCols=["hashed", *append], outputCol="counts"),
        ]
    return _materialize_counts(stages, examples)


def _fit_idf(
    vectorized: Fitted, buckets: int, append: Sequence[str], min_df: int = 3
) -> Fitted:
    train = _select_training_rows(vectorized.rows)
    if train.isEmpty():
        idf = [0.0] * buckets
    else:
        idf = IDF(minDocFreq=min_df, inputCol="counts").fit(train).idf.toArray()
    return vectorized.then(
        _build_weighting_stage([*idf[:buckets], *(1.0 for _ in append)])
    )


def fit_hashed_features(
    examples: DataFrame,
    stop_words: Sequence[str],
    buckets: int,
    min_df: int = 3,
    append: Sequence[str] = (),
) -> Fitted:
    """Fit hashed TF-IDF ``features``, followed by the unscaled ``append`` columns.

    Buckets in fewer than ``min_df`` documents get weight 0. The fit excludes held-out rows.
    """
    vectorized = _hashed_counts(examples, stop_words, buckets, append)
    return _fit_idf(vectorized, buckets, append, min_df)


def count_regression_terms(examples: DataFrame, stop_words: Sequence[str]) -> Fitted:
    """Compute the stateless part of the score model's features, which can be shared across folds."""
    return _hashed_counts(examples, stop_words, REGRESSION_BUCKETS, ["text_length"])


def fit_regression_idf(vectorized: Fitted) -> Fitted:
    """Weight the output of :func:`count_regression_terms` by an IDF fitted on the training set."""
    return _fit_idf(vectorized, REGRESSION_BUCKETS, ["text_length"])


def fit_regression_features(examples: DataFrame, stop_words: Sequence[str]) -> Fitted:
    """Fit the score model's ``features``: 16,384 hashed TF-IDF weights, then the text length."""
    return fit_regression_idf(count_regression_terms(examples, stop_words))
