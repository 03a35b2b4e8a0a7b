"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames:

token_counts          tokens of whole documents attributed to their sections
decontamination       benchmark passages found in documents and removed
near_duplicates       groups of exact and near copies
page_text             main text of web pages
secret_scan           credentials, and who else uses them
piece_encoding        SentencePiece encoding and decoding
quality_network       byte-level convolutional quality score
chat_format           conversations of many layouts in one training template
toxic_passages        toxic passages and a calibrated document score
nearest_neighbours    approximate nearest neighbours of vectors
common_lines          lines that stand in many documents, removed
conversation_trie     shared beginnings of conversations
manifest              a Merkle tree over a dataset, with a proof for each row

``jobs`` applies them to tables of a folder.
"""
