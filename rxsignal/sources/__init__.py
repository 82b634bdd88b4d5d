"""Readers and writers: landed pages, seeds, bronze, versioned result tables, CSV export."""
