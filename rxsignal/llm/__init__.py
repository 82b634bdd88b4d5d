"""Operators that prepare web text for training language models, and the jobs that apply them to tables."""
