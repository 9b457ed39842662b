"""Structured Streaming jobs: the staging, latest-bar and refresh jobs over response streams."""
