"""Per-group learners run inside grouped pandas stages."""
