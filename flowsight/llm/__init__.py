"""Training-corpus operators: quality, toxicity, secrets, duplicates, leaks, mixing, sharding, chat.

Each module holds one operator with a general interface; :mod:`flowsight.llm.jobs`
applies them to whole tables.  Nothing else in the library depends on this package.
"""
