"""Running totals over tables that arrive incrementally (Structured Streaming)."""
