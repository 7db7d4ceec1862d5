"""Text preprocessing for language model training: extraction, filtering, deduplication, encoding and sharding.

Operators take documents as a DataFrame with ``doc_id`` and ``text``, or pages with ``page_id``, ``url`` and
``html``. Unless documented otherwise, null text is treated as empty, text is never truncated,
empty input produces empty output, and extra columns are ignored regardless of their names.
"""
