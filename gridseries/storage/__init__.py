"""Output storage: sinks, the shared scratch folder and commit-based stores."""
