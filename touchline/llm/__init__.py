"""Text corpus preparation for language model training: cleaning, deduplication, mixing and tokenisation.

Most operators take a DataFrame of documents with `doc_id` and `text` columns; one takes web pages and one takes
conversations. Operators read only their documented columns, so additional columns may have any name, and filters pass
them through unchanged. Nothing else in touchline depends on this package.
"""
