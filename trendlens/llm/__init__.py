"""Text corpus preparation for language-model training: filtering, deduplication, mixing and packaging.

Operators take a DataFrame of documents with at least ``doc_id`` and ``text``.
"""

from trendlens.sources.arrow_files import register_module_by_value

register_module_by_value(__name__)
