"""Preparation of training text for language models: scoring, rules, duplicates, secrets, packing.

Operators take and return DataFrames. Each module holds one operator; ``queries`` applies them
to a folder of tables.
"""
