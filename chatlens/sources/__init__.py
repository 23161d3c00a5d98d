"""Readers, decoders and sinks for the landed chat, catalog and listing tables."""
