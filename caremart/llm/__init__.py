"""Text corpus preprocessing for language-model training.

Each operator takes and returns DataFrames; ``queries`` applies them to a directory of tables. The
rest of the library does not depend on this package.
"""
