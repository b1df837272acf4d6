"""Operators that prepare text corpora for language-model training.

  exact      exact copies, found with a two-pass Bloom filter
  quality    importance resampling towards good text
  urls       association rules over URL tokens
  mixing     hierarchical token budgets over sources
  passages   passages repeated across documents (compact windows)
  tokens     BPE encoding through a table of distinct words
  vectors    near-duplicate embeddings (random hyperplanes)
  near       near-duplicate documents (weighted MinHash)
  chat       conversations as training windows with loss masks
  toxicity   toxic passages by maximum-scoring segments
  phrases    collocations, counted over shards
  targets    resampling towards the words of a target collection
  packing    pieces of documents packed into training sequences
  jobs       each of them applied to a folder of tables
"""
