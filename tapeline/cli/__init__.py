"""Command-line interface. Each command is a function whose annotated parameters define its options."""
