"""Models trained on the archive. Training is distributed; only coefficients and small summaries are collected."""
