"""Readers, response replay, decoding, live fetching and sinks."""
