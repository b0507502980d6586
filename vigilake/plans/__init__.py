"""Table-level jobs and the lazy derivation of the lake's layers from the extracts."""
