"""Readers and writers: input tables, line files, dated snapshots, wide CSV, ledger."""
