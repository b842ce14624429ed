"""Preparing text for language-model training: one module per operator.

``toxicity`` grades documents, ``embedding_dedup`` and ``minhash_dedup`` find near copies,
``packing`` fills training sequences, ``mixing`` balances sources, ``url_filter`` and
``quality`` judge pages and documents, ``line_dedup`` removes boilerplate lines,
``sharding`` cuts a corpus into even shards, ``html_text`` renders web pages, ``search`` ranks
documents for a list of items, ``conversations`` repairs the order of speakers and
``token_files`` stores token ids compactly.
``queries`` applies each of them to the stored tables.
"""

import sys

from pyspark import cloudpickle

# Task functions travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
