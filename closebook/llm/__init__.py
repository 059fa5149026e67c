"""Text preprocessing for LLM training: extraction, filtering, deduplication, tokenisation, sharding and scoring.

Operators take a DataFrame of documents and read only `doc_id` and `text`, so other columns may have any name.
Null text is treated as empty. Reports have one row per input row, including duplicates, and an empty input
produces an empty report. Functions that filter or rewrite documents preserve the input columns.
"""
