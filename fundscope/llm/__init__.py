"""Preparing text corpora for language-model training: filtering, scoring,
deduplication, mixing, packing and archive reading over whole tables.

`jobs` holds one function per job, taking `(spark, folder)`.  The other
modules hold the operators, which take and return DataFrames.
"""

from fundscope.functions.portable import ship_by_value

ship_by_value(__name__)
