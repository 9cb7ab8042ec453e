"""Data cleaning for manually maintained workbooks and poolside records."""
