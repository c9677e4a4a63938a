"""Finding and redacting personal data with SQL expressions alone.

Patterns of high recall propose overlapping ``candidates``. Those that pass a strict check of their
format are certain; boosted trees judge the rest by format and context. ``detection`` trains the
trees and compiles them into an expression, so a corpus takes one scan and no shuffle or Python.
"""
