"""End-to-end reports assembled from the operators."""
