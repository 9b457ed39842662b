"""Composed jobs: the transform, the daily refresh and its variants."""
