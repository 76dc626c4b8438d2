"""Operators that turn a crawl of documents into training data, and the jobs that apply them."""
