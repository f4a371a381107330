"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames: tokenising, page extraction, fingerprints,
near-duplicate and repeated-passage removal, quality scores and rules, token counts,
packing, chat formatting, phrases, shared conversation openings and vector search.
Nothing else in the library imports this package.
"""
