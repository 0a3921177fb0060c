"""Defaults shared by the jobs. The operators take each of them as a parameter."""

from typing import NamedTuple

SEED = 42

# Primary tags used as the classifier's class labels, in report order.
CLASSES = (
    "python",
    "javascript",
    "java",
    "c#",
    "php",
    "android",
    "html",
    "jquery",
    "c++",
    "ios",
)

# Tags whose question volume is tracked over time.
TRACKED_TAGS = ("python", "javascript", "java", "c#", "php")

# Candidate topic counts (k) for LDA model selection.
TOPIC_COUNTS = (5, 8, 10, 12)


class VocabularyLimits(NamedTuple):
    """Keep the ``size`` most frequent terms that appear in at least ``min_df`` documents."""

    size: int
    min_df: int


CLASSIFIER_VOCABULARY = VocabularyLimits(size=32_768, min_df=3)
TOPIC_VOCABULARY = VocabularyLimits(size=5_000, min_df=10)

# Number of hash buckets for the score model, which uses feature hashing instead of a vocabulary.
REGRESSION_BUCKETS = 16_384
