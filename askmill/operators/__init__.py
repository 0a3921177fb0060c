"""DataFrame-to-DataFrame transformations.

Two inputs are common. ``tags`` is the raw tag table ``(id, tag_pos, tag)``, which may contain
duplicate rows and null tags. ``corpus`` is the output of ``cleaning.questions_clean``, either
materialized or lazy. Strings sort by code point, with nulls first.
"""
