"""Preparation of text for training language models: extraction, filtering, deduplication and mixing.

Nothing else in the library depends on this package.
"""

from haulsight.session import pickle_module_by_value

pickle_module_by_value(__name__)
