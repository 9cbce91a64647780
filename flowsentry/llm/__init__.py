"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``jobs`` has
the ready-made jobs ``(spark, data_dir) -> DataFrame`` over the ``documents``
and ``benchmark`` tables of a folder.

- ``decontaminate``  finds benchmark passages in documents with an FM-index per shard
- ``simhash``        near-duplicate documents by fingerprints grouped at covering-code anchors
- ``secrets``        incremental scan for leaked credentials over a ledger of text versions
- ``suffixes``       removes long repeated byte strings with a family of suffix arrays
- ``licenses``       detects license notices with ordered signature rules
- ``lines``          removes repeated and near-repeated lines
- ``tokenfile``      seekable compressed files of token ids
- ``quality``        quality rules ordered by rejection per cost
- ``packing``        packs token sequences into fixed windows, best fit first
- ``bpe``            counts byte-pair tokens with array operations
- ``merkle``         a hash-tree manifest with a proof for every document
- ``mixing``         mixes sources to target weights along a curriculum
- ``trie``           the openings that conversations share, in radix trees (``radix``)
"""
