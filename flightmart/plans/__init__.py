"""Query plans of the curation job: curation, reports, ledger and loads."""
