"""Operators that prepare text, chats and vectors as training data for language models.

Each module holds one operator with its own interface and, at the end, the
job that applies it to whole tables in a folder: ``job(spark, base_dir)``.
Nothing outside this subpackage imports it.
"""
