"""Warehouse maintenance: user erasure, exports, storage cleanup and SQL access."""
