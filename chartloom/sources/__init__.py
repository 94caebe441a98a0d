"""Table storage and parsers that flatten landed API responses into typed rows."""
