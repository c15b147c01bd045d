"""Preparation of language-model training data: cleaning, de-duplication,
search, mixing, packing and tokenised output over whole document tables."""
