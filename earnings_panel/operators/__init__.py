"""DataFrame-to-DataFrame steps of the calendar, history and ledger jobs."""
