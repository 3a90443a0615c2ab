"""Operators that turn a corpus of documents into training data for language models.

Import each from its module, so that a job needs only the libraries that its own operators use:

``language``
    ``LanguageIdentifier``, by error-correcting output codes
``quality``
    ``score_quality``, by positive-unlabelled learning
``toxicity``
    ``score_toxicity``, by the votes of the nearest labelled examples
``simhash``
    ``near_duplicate_groups`` and ``drop_near_duplicates``, by anchor points
``decontamination``
    ``flag_contamination`` and ``drop_contaminated``, by spaced seeds
``pii``
    ``find_pii`` and ``redact_pii``, by patterns and a conditional random field
``fingerprints``
    ``fingerprint_documents`` and ``compare_versions``, by invertible Bloom lookup tables
``token_counts``
    ``count_tokens``, by byte-pair merging
``pieces``
    ``encode_pieces`` and ``decode_pieces``, for SentencePiece models
``sharding``
    ``assign_shards`` and ``write_shards``, by stratified interleaving
"""
