"""Operators that turn a raw text corpus into training data for a language model.

Documents have the columns `doc_id` and `text`; vectors have `vec_id` and `embedding`; web pages have `page_id`, `url`
and `html`. Nothing else in the library depends on this package.
"""
