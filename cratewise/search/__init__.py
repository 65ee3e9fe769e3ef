"""Semantic and lexical product search: embeddings, nearest neighbours, clustering and near-duplicate detection."""
