"""Operators that turn a raw corpus into training data for language models.

* ``surrogates``: pseudonymize PII with realistic keyed surrogates.
* ``decontamination``: detect exact and fuzzy matches of benchmark passages.
* ``jaccard_join``: find and cluster near-duplicates with an exact similarity join.
* ``language_id``: identify each text's language, or reject the text.
* ``toxicity``: detect toxic passages and score documents.
* ``token_files``: store token IDs in bit-packed files with random access.
* ``permutation_index``: search embeddings by inner product.
* ``token_counts``: count subword tokens without materializing them.
* ``warc``: archive pages with Zstandard dictionary compression.
* ``mixing``: mix sources to exact token budgets.

``queries`` applies each operator to the tables in a data directory. Task functions are pickled by
value, so executors need the third-party dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
