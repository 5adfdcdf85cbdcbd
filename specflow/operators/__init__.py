"""DataFrame-to-DataFrame operators over spec records and response logs."""
