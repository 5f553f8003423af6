"""Streaming jobs: incremental imports, running profiles and continuous scoring."""
