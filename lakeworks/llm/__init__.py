"""Operators that turn raw crawled text and vectors into language-model training data."""
