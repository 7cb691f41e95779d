"""DataFrame-to-DataFrame operators: rates, pricing, quality, motels, analytics, files."""
