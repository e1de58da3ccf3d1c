"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface and, at its end, a
``run_*`` query that applies it to whole tables below a folder:

``licenses``      licence of every file, from its text or its folder
``secrets``       credentials and random-looking strings
``vector_join``   near-duplicate embeddings
``simhash``       near-duplicate texts by fingerprint distance
``toxicity``      toxic documents
``sketches``      document fingerprints for likeness and containment
``url_filter``    accepted and rejected web addresses
``mixing``        source shares by target weight
``packing``       fixed-length token sequences
``chat``          chat transcripts with a loss mask
``manifest``      Merkle manifest with a proof for every record
``lexical_search``  documents ranked by the rare words they share with a query
``exact_copies``  groups of equal texts, by a stream with disk-backed state

Nothing outside this subpackage imports it.
"""
