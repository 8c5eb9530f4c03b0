"""Prepare a text corpus for training language models: filter, deduplicate, mix and pack it.

The rest of the library does not depend on this package.
"""
