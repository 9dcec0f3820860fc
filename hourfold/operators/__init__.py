"""DataFrame-to-DataFrame operators for keyed hourly series."""
