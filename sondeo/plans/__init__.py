"""End-to-end jobs composed from the operators; each reads tables from a folder."""
