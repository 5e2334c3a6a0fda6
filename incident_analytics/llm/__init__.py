"""Preparing text corpora for training language models.

Each module holds one operator of general use, most with a ``run_<name>(spark,
root)`` function that applies it to a table of a data root:

* ``line_rules``       word and repetition limits, lines shared across documents;
* ``rule_ensemble``    quality score from a sparse ensemble of learned rules;
* ``simhash``          near-duplicate groups by SimHash fingerprints;
* ``decontaminate``    benchmark passages found with an FM-index;
* ``byte_bpe``         byte-level BPE encoding and decoding;
* ``token_shards``     token ids stored as wavelet matrices;
* ``warc``             web archives read by coalesced byte ranges of an index;
* ``html_blocks``      main text of web pages by a conditional random field;
* ``url_filter``       host rules and a weighted vocabulary of url terms;
* ``toxicity``         severity grades by ordinal regression;
* ``periodic_runs``    stretches of words that repeat with a fixed period;
* ``repeated_bytes``   removal of long strings that occur more than once;
* ``prefix_tree``      openings that conversations share.

Functions of this package that run in tasks travel with the job, so workers
need only the third-party libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
