"""Column-level helpers: text cleaning, calendar parts, exact money arithmetic, sentiment."""
