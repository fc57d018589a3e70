"""Models trained on warehouse data, each evaluated against a naive baseline."""
