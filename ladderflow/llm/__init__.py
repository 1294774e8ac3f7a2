"""Operators for preparing training text: mixing, filtering, de-duplication, extraction and tokenising.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of tables. Operators take columns by name, keep no
state between runs and read nothing but what they are given.
"""
