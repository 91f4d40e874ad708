"""Operators for preparing training text at corpus scale.

Each module holds one operator; ``queries`` applies them to whole tables.
Nothing else in the library imports this package.
"""
