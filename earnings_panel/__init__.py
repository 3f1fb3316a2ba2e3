"""Earnings calendar, estimate history and load ledger as Spark jobs.

The package turns stored web pages (earnings-calendar listings and rendered
estimate tables) into three datasets:

* a dated earnings calendar per snapshot day, by sector or by industry;
* a long estimate history of EPS and revenue per ticker, calendar quarter and
  source, with every company's fiscal quarters moved onto one calendar axis;
* an append-only load ledger that makes the history backfill resumable.

Layout: ``functions`` holds column expressions, ``sources`` readers and
writers, ``operators`` DataFrame-to-DataFrame steps, ``plans`` the jobs that
chain them over a folder of tables, and ``streaming`` the incremental jobs.
"""
