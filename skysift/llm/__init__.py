"""Operators that turn raw text into training data for language models.

Operators take DataFrames and select only the columns they need, so extra input columns cannot
cause name collisions. Nothing else in the library depends on this package.

A *word* is a run of characters other than ASCII whitespace (space, or tab through carriage return).
Null text is treated as empty, and empty input produces empty output. Texts are never truncated:
a task needs enough memory for a few megabytes of text, or for its longest document.
"""
