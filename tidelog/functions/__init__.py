"""Column expressions for JSON strings and UTC date/time arithmetic."""
