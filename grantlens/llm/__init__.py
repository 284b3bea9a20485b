"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator with a general interface; ``queries`` applies them with production
parameters to the tables of a folder.

* ``quality_rules`` - rule ledger: every rule evaluated once, policies applied to its bits.
* ``exact_dedup``   - exact duplicates behind a Bloom filter.
* ``near_dedup``    - SimHash groups by the generalised pigeonhole principle.
* ``mixing``        - source mixing by entropy balancing.
* ``packing``       - token sequences packed from the length histogram.
* ``repeated_text`` - removal of long repeated passages by prefix-free parsing.
* ``secrets``       - secret scan behind a trigram index.
* ``toxicity``      - toxicity scores of text restored from obfuscation.
* ``quality_model`` - ordinal regression of graded quality.
* ``licenses``      - licence notices found by conditional compression.
* ``divergence``    - differences between sources by the terms they use.
* ``set_join``      - exact Jaccard join of n-gram sets in prefix trees.
* ``spelling``      - spelling variants by partition-and-enumerate signatures.
* ``shared``        - word and array expressions, written tables, joins on skewed groups.
"""
