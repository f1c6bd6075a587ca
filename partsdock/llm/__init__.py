"""Text corpus preprocessing for language model training.

Each document is a row with an integer `doc_id` and a `text` column. Each module implements one operator, and most
also define a job that applies it to a directory of tables. `words`, `components` and `ordering` provide shared helpers.
"""
