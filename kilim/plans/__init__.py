"""Business jobs. Functions named after a report take (spark, base_dir) and return its DataFrame."""
