"""Operators that turn raw documents and chat logs into training data.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies them
with production settings to the tables of a corpus folder.
"""
