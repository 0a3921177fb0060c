"""Stop word lists for the text models."""

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame

MAX_STOP_WORDS = 100_000

# Words common to nearly all forum questions. The score and topic models ignore them.
DOMAIN_WORDS = """
    use used using want need know like get one code file error work make way also would could
    run try line set value add new see help following example please thanks question
""".split()

# Generic programming terms that would dominate every topic. Only the topic models ignore them.
TOPIC_WORDS = """
    function class method object return string number data list array type null true false
    com http www
""".split()


@dataclass(frozen=True)
class StopWords:
    """Three stop word lists, applied cumulatively by the classifier, score and topic models."""

    english: tuple[str, ...] = ()
    domain: tuple[str, ...] = ()
    topic: tuple[str, ...] = ()

    @property
    def for_classifier(self) -> tuple[str, ...]:
        return self.english

    @property
    def for_regression(self) -> tuple[str, ...]:
        return self.english + self.domain

    @property
    def for_topics(self) -> tuple[str, ...]:
        return self.english + self.domain + self.topic

    @classmethod
    def default(cls) -> "StopWords":
        """Load Spark's English list and the built-in forum lists. Needs an active SparkSession."""
        english = StopWordsRemover.loadDefaultStopWords("english")
        return cls(tuple(english), tuple(DOMAIN_WORDS), tuple(TOPIC_WORDS))

    @classmethod
    def from_table(cls, df: DataFrame) -> "StopWords":
        """Load ``(word, word_list)`` rows. The count is capped, as every query plan embeds them."""
        rows = df.select("word", "word_list").take(MAX_STOP_WORDS + 1)
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(
                f"The stop word table has more than {MAX_STOP_WORDS:,} rows"
            )

        def get_words(list_name: str) -> tuple[str, ...]:
            return tuple(
                sorted(word for word, word_list in rows if word_list == list_name)
            )

        return cls(get_words("english"), get_words("domain"), get_words("topic"))
