"""Models trained on Spark: boosted trees, field-aware factorization machines, word embeddings and clustering."""
