"""Data quality: article defects, key violations, column profiles, and their low-cost approximations."""
