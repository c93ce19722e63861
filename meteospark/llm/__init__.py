"""Operators that turn a text corpus into training data for language models.

``corpus`` defines the shared rules for edge-case rows, and ``queries`` applies each operator to
the tables in a data directory. Nothing else in the library depends on this package.
"""

from meteospark.execution import register_module_by_value

register_module_by_value(__name__)
