"""Preparing a text corpus for training language models.

Each module holds one operation over tables of documents, embeddings or
conversations; ``queries`` applies them to a folder of tables:

* ``packing``        best-fit packing of tokenized documents into sequences
* ``shingle_join``   exact Jaccard join on word shingles with signature trees
* ``lattice``        near-duplicate embeddings by E8 lattice hashing
* ``toxicity``       character n-gram classifier with naive Bayes scaling
* ``exact_copies``   exact duplicates behind a two-pass Bloom filter
* ``line_dedup``     lines repeated across documents, as keep bitmaps
* ``quality``        nearest-neighbour vote over latent-semantic vectors
* ``secret_scan``    credentials by pattern and by learned automata
* ``mixing``         source mixing on a low-discrepancy schedule
* ``chats``          collapsing cumulative conversation snapshots
* ``neighbours``     approximate nearest neighbours by a forest of projection trees
* ``chat_repair``    cheapest edits that restore the order of roles, by auction
* ``merkle``         manifest of digests with a proof for every row

``text_hashing`` and ``linking`` hold what several of them share.
"""
