"""Materialised views that are updated incrementally, without full recomputation."""
