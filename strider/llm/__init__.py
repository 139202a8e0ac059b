"""Operations on text, web pages and embeddings that prepare training data."""
