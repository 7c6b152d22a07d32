"""Reports for business users to review article data."""
