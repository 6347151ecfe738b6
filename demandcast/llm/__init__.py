"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any further columns) or web pages, with the job that applies it to the
tables of a data folder:

* ``packing``          -- best-fit packing of token sequences.
* ``decontamination``  -- benchmark passages found by winnowed fingerprints.
* ``simhash``          -- near-duplicate documents by SimHash.
* ``repetition``       -- quality rules on repetition by suffix arrays.
* ``line_dedup``       -- near-duplicate lines by MinHash.
* ``warc``             -- fixity audit of archive replicas by hash trees.
* ``pii``              -- personal data found by a conditional random field.
* ``quality``          -- quality classifier by quadratic discriminant analysis.
* ``secret_scan``      -- leaked credentials found by randomness tests.
* ``url_filter``       -- page filter on segmented host names.
* ``hyperminhash``     -- near-duplicate documents by compressed minimum hashes.
* ``lexical_search``   -- exact ranked search with ball trees.
* ``manifest``         -- hash-tree manifest that proves the rows of a table.
* ``minhash``          -- minimum hashes and parity sketches of sets.
* ``band_links``       -- links between sets that share a band of minimum hashes.
* ``naming``           -- names for helper columns.
* ``components``       -- connected components of a link table.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their tasks, so the
# package itself need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
