"""DataFrame-to-DataFrame steps shared by the views, reports and models."""
