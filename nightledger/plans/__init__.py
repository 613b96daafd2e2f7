"""The rental listings pipeline, its analyses and its checks."""
