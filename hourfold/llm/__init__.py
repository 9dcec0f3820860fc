"""Operators for preparing language-model training text: similarity joins, decontamination, vector
search, quality scoring, secret and licence scans, page extraction, token counts, packing, WARC."""
