"""Readers and writers: landed API pages, the store folder, JDBC delivery."""
