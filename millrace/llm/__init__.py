"""Operators that prepare text for training language models: filtering, deduplication, redaction, mixing, encoding.

All operators share three conventions. Words are delimited by ASCII whitespace. Null text is treated as empty. Columns
added by an operator overwrite input columns of the same name, and all other columns pass through unchanged.
"""
