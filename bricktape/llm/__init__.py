"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and share this contract:

* Null text is treated as an empty string, and empty input produces empty output.
* Text is always read in full, regardless of length. Invalid UTF-8 bytes are treated as U+FFFD.
* Row-wise operators return one output row per input row. An added column overwrites any existing
  column of the same name; all other columns pass through.
* Cross-document operators require each ID to identify a single document. They drop rows with a
  null ID and deduplicate by ID; see ``corpus.Corpus``.

Nothing else in the library imports this package.
"""
