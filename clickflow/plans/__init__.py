"""Composed query plans: each public function takes (spark, base_dir, ...) and returns a DataFrame."""
