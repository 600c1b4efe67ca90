"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Other
columns are ignored unless documented as passed through. Nothing else in the library imports this
package.
"""
