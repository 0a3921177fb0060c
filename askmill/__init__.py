"""Spark jobs that clean, explore and model the posts of a question-and-answer forum.

Subpackages, from low-level building blocks to end-to-end jobs:

* ``functions``: column expressions.
* ``sources``: readers and writers.
* ``operators``: DataFrame transformations.
* ``models``: text features, the tag classifier, score models and topic models.
* ``streaming``: jobs that update results incrementally as rows arrive.
* ``plans``: end-to-end queries and jobs over a data directory.
"""

__version__ = "0.1.0"
