"""Operators that prepare a document corpus for training a language model. Nothing else in the library uses them."""
