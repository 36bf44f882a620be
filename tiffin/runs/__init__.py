"""Orchestration of all warehouse layers from a single entry point."""
