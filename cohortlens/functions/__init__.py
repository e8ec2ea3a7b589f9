"""Column expressions that parse page text into typed values. None of them raises on malformed input."""
