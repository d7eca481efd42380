"""Structured Streaming jobs: incremental budget import and a self-maintaining consolidation summary."""
