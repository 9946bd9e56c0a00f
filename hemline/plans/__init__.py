"""File handling, summaries and blending for production plans."""
