"""Streaming: the nightly job and the rules run incrementally over landed files."""
