"""End-to-end jobs over the lake tables, each a function of (session, folder)."""
