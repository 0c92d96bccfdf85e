"""Models trained on the listening history, each with its own evaluation."""
