"""Preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrame to DataFrame with
its parameters as arguments.  ``corpus_jobs`` applies them to the tables of a
corpus folder.  Operators that need several passes write intermediate tables
to the session's shared checkpoint folder, so a lost executor costs only the
tasks it was running.
"""
