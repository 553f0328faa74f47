"""Text preprocessing for language-model training: filtering, scoring, deduplication and tokenization.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as empty, invalid UTF-8 bytes are decoded as U+FFFD, and long texts are not truncated.
- Reports have one row per input row, so an empty input produces an empty report. Ids may be null or duplicated.
- Reports ignore all other columns, regardless of name. Filters and text transforms pass them through unchanged.
"""
