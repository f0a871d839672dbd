"""Operators that prepare text corpora for training language models.

Each module implements one DataFrame operator, and ``jobs`` applies them to the input tables. The rest
of the library doesn't depend on this package.
"""

from barwright.session import register_module_by_value

register_module_by_value(__name__)
