"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

* ``url_filter``: URL filtering with explicit rules and association rules mined from labelled URLs
* ``html_extraction``: main text extraction by removing per-host boilerplate
* ``language_id``: identification of each document's language mix
* ``line_dedup``, ``substring_dedup``, ``simhash``: deduplication of lines, passages and documents
* ``phrase_fingerprints``: compression-like text similarity
* ``personal_data``: detection and redaction of addresses, numbers, secrets and names
* ``decontamination``: detection of overlap with benchmark items
* ``packing``: packing of tokens into fixed-length sequences
* ``queries``: entry points that run each of these on a snapshot folder
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
