"""Data sources: landed input, the continent lookup file and the table store."""
