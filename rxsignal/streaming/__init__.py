"""Structured Streaming versions of the daily loops: landed pages → bronze, bronze → silver."""
