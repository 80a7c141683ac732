"""Preparation of language-model training text on Spark.

Every module holds one operator on a table of documents (``doc_id``, ``text``, ...)
and one function of ``(spark, root)`` that applies it to the whole ``documents``
table of a data folder:

* ``quality_rules``     rule cutoffs with a bound on wrongly rejected good documents
* ``disclosure``        personal data, and terms that give personal data away
* ``syncmers``          document fingerprints from closed syncmers
* ``sentencepiece_codec`` SentencePiece models run by the tokenizers library
* ``external_shuffle``  two-pass shuffle into shards
* ``repeated_passages`` removal of long byte strings that occur more than once
* ``tool_calls``        tool calls linked to their results
* ``toxicity``          toxicity scores from weak supervision
* ``packing``           token sequences with least slack
* ``ngram_join``        groups of documents with nearly equal n-gram sets
* ``periodic_runs``     words that come round again and again
* ``prefix_trie``       openings that conversations share
* ``web_archives``      pages in WARC archives compressed with Zstandard
"""

import sys

from pyspark import cloudpickle

# Executors need not have this package installed: its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
